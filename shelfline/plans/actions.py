"""Jobs over the user-action topic (``action_feed``) and the accounts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import accounts as U
from shelfline.operators import actions as A
from shelfline.operators import messages as M
from shelfline.operators import reading as R
from shelfline.sources.tables import read_table


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "action_feed")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.events(_feed(spark, data_dir))


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_users")


def partition_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: messages, offset range and broker-time range."""
    return M.partition_offsets(_feed(spark, data_dir))


def topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of the archived topic once, as raw envelope rows."""
    return M.envelope_rows(_feed(spark, data_dir))


def ordered_first_rows(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The first n distinct messages of the action topic by (partition, offset)."""
    return M.ordered_first(_feed(spark, data_dir), n)


def parsed_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct message as a flat row, corrupt ones flagged with null fields."""
    parsed = A.parse_actions(_feed(spark, data_dir))
    return M.distinct_messages(parsed, ["timestamp", *A.EVENT_COLUMNS, "corrupt"]).select(
        "partition", "offset", "timestamp", *A.EVENT_COLUMNS, "corrupt"
    )


def num_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global 64-bit sum and count of the action amounts."""
    return A.num_global(_events(spark, data_dir))


def user_num_sum_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user_id: 64-bit sum and count of the action amounts."""
    return A.num_sum_count_by_user(_events(spark, data_dir))


def num_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per amount text, exactly as sent."""
    return A.num_value_counts(_events(spark, data_dir))


def actions_num_above(spark: SparkSession, data_dir: str, bound: int = 1) -> DataFrame:
    """Events whose amount exceeds ``bound``."""
    return A.num_above(_events(spark, data_dir), bound)


def user_type_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per (user type, event name) as sent by the clients."""
    return A.user_type_event_counts(_events(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of produce time: distinct users and events."""
    return A.daily_active_users(_events(spark, data_dir))


def daily_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of produce time: events and an estimate of distinct users (1 % RSD)."""
    return A.daily_active_users_approx(_events(spark, data_dir))


def dedup_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event uuid: its earliest message and how many copies it has."""
    return A.first_per_uuid(_events(spark, data_dir))


def user_action_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (account, event) pair matching on user name, hot names salted."""
    feed = _feed(spark, data_dir)
    return U.user_action_pairs(_users(spark, data_dir), A.events(feed), U.hot_action_names(feed))


def user_action_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user name: sorted account ids and sorted event (partition, offset) pairs."""
    return U.user_action_cogroup(_users(spark, data_dir), _events(spark, data_dir))


def inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose name has no event at all."""
    return U.inactive_users(_users(spark, data_dir), _events(spark, data_dir))


def orphan_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user_id that matches no account: events and the first broker time."""
    return U.orphan_actions(_users(spark, data_dir), _events(spark, data_dir))


def error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the streaming error filter, over distinct messages."""
    return M.distinct_containing(_feed(spark, data_dir), "error")


def audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the streaming audit log, over distinct messages."""
    return M.audit_line(M.distinct_messages(_feed(spark, data_dir), ["value"]))


def send_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition and UTC day: events, late arrivals, seconds-clock producers, largest lag."""
    return A.send_lag(_events(spark, data_dir))


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: sessions of events with pauses of at most 30 minutes."""
    return A.sessions(_events(spark, data_dir))


def also_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every resource, the ten others that most of its readers also read."""
    return R.also_read(R.readers(_events(spark, data_dir)))


def error_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every failed action, how long it took until the same user succeeded."""
    return R.error_recovery(_events(spark, data_dir))


def account_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the accounts created in a month, how many are active in it and in each later one."""
    return U.retention(_users(spark, data_dir), _events(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

DISTINCT_ACTION_MESSAGES_SQL = 'SELECT DISTINCT ON (topic, "partition", "offset") * FROM action_feed'

PARSED_ACTIONS_SQL = f"""
WITH t AS (
  SELECT "partition", "offset", "timestamp", try(decode(value)) AS txt FROM ({DISTINCT_ACTION_MESSAGES_SQL})
), j AS (
  SELECT *, coalesce(try(json_type(txt)) = 'OBJECT', false) AS ok FROM t
), k AS (
  SELECT "partition", "offset", "timestamp", ok, CASE WHEN ok THEN txt END AS js FROM j
)
SELECT "partition", "offset", "timestamp",
  js->>'$.uuid' AS uuid,
  try_cast(js->>'$.header.produceTime' AS BIGINT) AS produce_time,
  try_cast(js->>'$.header.sendTime' AS BIGINT) AS send_time,
  js->>'$.header.systemName' AS system_name,
  js->>'$.header.serverIp' AS server_ip,
  js->>'$.header.clientIp' AS client_ip,
  js->>'$.header.userId' AS user_id,
  js->>'$.header.userType' AS user_type,
  js->>'$.body.eventType' AS event_type,
  js->>'$.body.eventName' AS event_name,
  js->>'$.body.num' AS num,
  js->>'$.body.resourceName' AS resource_name,
  NOT ok AS corrupt
FROM k
"""

EVENTS_SQL = f"SELECT * FROM ({PARSED_ACTIONS_SQL}) WHERE NOT corrupt"

_AMOUNT = "CASE WHEN regexp_full_match(num, '-?[0-9]{1,18}') THEN num::BIGINT END"

PARTITION_OFFSETS_SQL = f"""
SELECT "partition", count(*)::BIGINT AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
  min("timestamp") AS first_time, max("timestamp") AS last_time
FROM ({DISTINCT_ACTION_MESSAGES_SQL}) GROUP BY "partition"
"""

TOPIC_REPLAY_SQL = f'SELECT topic, "partition", "offset", "timestamp", key, value FROM ({DISTINCT_ACTION_MESSAGES_SQL})'

ORDERED_FIRST_ROWS_SQL = f"""
SELECT "partition", "offset", "timestamp" FROM ({DISTINCT_ACTION_MESSAGES_SQL}) ORDER BY "partition", "offset" LIMIT 2
"""

NUM_GLOBAL_SQL = f"""
SELECT coalesce(sum({_AMOUNT}), 0)::BIGINT AS total, count({_AMOUNT})::BIGINT AS events FROM ({EVENTS_SQL})
"""

USER_NUM_SUM_COUNT_SQL = f"""
SELECT user_id, sum(a)::BIGINT AS num_sum, count(*)::BIGINT AS num_count
FROM (SELECT user_id, {_AMOUNT} AS a FROM ({EVENTS_SQL})) WHERE a IS NOT NULL GROUP BY user_id
"""

NUM_VALUE_COUNTS_SQL = f"SELECT num, count(*)::BIGINT AS events FROM ({EVENTS_SQL}) GROUP BY num"

ACTIONS_NUM_ABOVE_SQL = f"""
SELECT "partition", "offset", user_id, a AS num
FROM (SELECT "partition", "offset", user_id, {_AMOUNT} AS a FROM ({EVENTS_SQL})) WHERE a > 1
"""

USER_TYPE_EVENT_COUNTS_SQL = f"""
SELECT user_type, event_name, count(*)::BIGINT AS events FROM ({EVENTS_SQL}) GROUP BY user_type, event_name
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT (DATE '1970-01-01' + CAST(floor(produce_time / 86400000) AS INTEGER)) AS day,
  count(DISTINCT user_id)::BIGINT AS users, count(*)::BIGINT AS events
FROM ({EVENTS_SQL}) WHERE produce_time IS NOT NULL GROUP BY 1
"""

DEDUP_UUID_SQL = f"""
SELECT uuid, "partition", "offset", user_id, event_name, produce_time, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY "timestamp", "partition", "offset") AS rn,
    count(*) OVER (PARTITION BY uuid)::BIGINT AS copies
  FROM ({EVENTS_SQL}) WHERE uuid IS NOT NULL
) WHERE rn = 1
"""

USER_ACTION_JOIN_SQL = f"""
SELECT u.user_id, u.username, u.user_type, e."partition", e."offset", e.event_name
FROM site_users u JOIN ({EVENTS_SQL}) e ON u.username = e.user_id
"""

USER_ACTION_COGROUP_SQL = f"""
WITH names AS (
  SELECT username AS name FROM site_users UNION SELECT user_id FROM ({EVENTS_SQL})
), a AS (
  SELECT username AS name, list_sort(list(user_id)) AS accounts FROM site_users GROUP BY username
), e AS (
  SELECT user_id AS name, list_sort(list({{'partition': "partition", 'offset': "offset"}})) AS events
  FROM ({EVENTS_SQL}) GROUP BY user_id
)
SELECT n.name AS username, coalesce(a.accounts, []::BIGINT[]) AS accounts,
  coalesce(e.events, []::STRUCT("partition" INTEGER, "offset" BIGINT)[]) AS events
FROM names n LEFT JOIN a ON n.name IS NOT DISTINCT FROM a.name LEFT JOIN e ON n.name IS NOT DISTINCT FROM e.name
"""

INACTIVE_USERS_SQL = f"""
SELECT user_id, username, created_at FROM site_users
WHERE username NOT IN (SELECT user_id FROM ({EVENTS_SQL}) WHERE user_id IS NOT NULL)
"""

ORPHAN_ACTIONS_SQL = f"""
SELECT user_id, count(*)::BIGINT AS events, min("timestamp") AS first_time
FROM ({EVENTS_SQL}) WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT username FROM site_users)
GROUP BY user_id
"""

ERROR_MESSAGES_SQL = f"""
SELECT "partition", "offset", try(decode(value)) AS value FROM ({DISTINCT_ACTION_MESSAGES_SQL})
WHERE value IS NOT NULL AND regexp_matches(hex(value), '^(..)*6572726F72')
"""

AUDIT_LOG_SQL = f"""
SELECT "partition", "offset",
  topic || '--' || "partition"::VARCHAR || '--' || "offset"::VARCHAR || '--' || coalesce(decode(value), 'null') AS line
FROM ({DISTINCT_ACTION_MESSAGES_SQL})
"""

STORED_ACTIONS_SQL = PARSED_ACTIONS_SQL

PUBLISHED_ACTIONS_SQL = f"""
SELECT NULL::BLOB AS key, json_merge_patch('{{}}', json_object(
  'uuid', js->'$.uuid',
  'header', json_object(
    'produceTime', try_cast(js->>'$.header.produceTime' AS BIGINT), 'sendTime', try_cast(js->>'$.header.sendTime' AS BIGINT),
    'systemName', js->'$.header.systemName', 'serverIp', js->'$.header.serverIp', 'clientIp', js->'$.header.clientIp',
    'userId', js->'$.header.userId', 'userType', js->'$.header.userType'),
  'body', json_object(
    'eventType', js->'$.body.eventType', 'eventName', js->'$.body.eventName', 'num', js->'$.body.num',
    'resourceName', js->'$.body.resourceName')
))::VARCHAR AS value
FROM (
  SELECT CASE WHEN ok THEN txt END AS js FROM (
    SELECT txt, coalesce(try(json_type(txt)) = 'OBJECT', false) AS ok
    FROM (SELECT try(decode(value)) AS txt FROM ({DISTINCT_ACTION_MESSAGES_SQL}))
  )
) WHERE js IS NOT NULL
"""

SEND_LAG_SQL = f"""
SELECT "partition", (DATE '1970-01-01' + CAST(floor(epoch_us("timestamp") / 86400000000) AS INTEGER)) AS day,
  count(*)::BIGINT AS events,
  count(*) FILTER (WHERE produce_time >= 100000000000 AND epoch_us("timestamp") // 1000 - produce_time > 3600000)::BIGINT AS late,
  count(*) FILTER (WHERE produce_time < 100000000000)::BIGINT AS seconds_clock,
  max(CASE WHEN produce_time >= 100000000000 THEN epoch_us("timestamp") // 1000 - produce_time END) AS max_lag_ms
FROM ({EVENTS_SQL}) GROUP BY 1, 2
"""

SESSIONS_SQL = f"""
SELECT user_id, min(produce_time) AS start_time, max(produce_time) AS end_time,
  max(produce_time) - min(produce_time) AS length_ms, count(*)::BIGINT AS events
FROM (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY produce_time, starts DESC ROWS UNBOUNDED PRECEDING) AS session
  FROM (
    SELECT user_id, produce_time, CASE WHEN produce_time - lag(produce_time) OVER (
      PARTITION BY user_id ORDER BY produce_time) <= 1800000 THEN 0 ELSE 1 END AS starts
    FROM ({EVENTS_SQL}) WHERE user_id IS NOT NULL AND produce_time IS NOT NULL
  )
) GROUP BY user_id, session
"""

ALSO_READ_SQL = f"""
WITH readers AS (
  SELECT DISTINCT user_id, resource_name FROM ({EVENTS_SQL})
  WHERE event_name IN ('read', 'download') AND user_id IS NOT NULL AND resource_name IS NOT NULL
), shared AS (
  SELECT a.resource_name, b.resource_name AS other_name, count(*)::BIGINT AS shared_readers
  FROM readers a JOIN readers b ON a.user_id = b.user_id AND a.resource_name <> b.resource_name GROUP BY 1, 2
)
SELECT resource_name, rank::INTEGER AS rank, other_name, shared_readers FROM (
  SELECT *, row_number() OVER (PARTITION BY resource_name ORDER BY shared_readers DESC, other_name) AS rank FROM shared
) WHERE rank <= 10
"""

ERROR_RECOVERY_SQL = f"""
WITH events AS (SELECT * FROM ({EVENTS_SQL}) WHERE user_id IS NOT NULL AND produce_time IS NOT NULL)
SELECT e."partition", e."offset", any_value(e.user_id) AS user_id, any_value(e.event_name) AS event_name,
  any_value(e.resource_name) AS resource_name, any_value(e.produce_time) AS produce_time,
  min(s.produce_time) - any_value(e.produce_time) AS recovery_ms
FROM events e LEFT JOIN events s ON s.user_id = e.user_id AND s.event_name || '_error' = e.event_name
  AND s.resource_name IS NOT DISTINCT FROM e.resource_name AND s.produce_time > e.produce_time
WHERE e.event_name LIKE '%\\_error' ESCAPE '\\' GROUP BY e."partition", e."offset"
"""

ACCOUNT_RETENTION_SQL = f"""
WITH active AS (
  SELECT DISTINCT user_id AS name, date_trunc('month', DATE '1970-01-01' + CAST(floor(produce_time / 86400000) AS INTEGER))::DATE AS month
  FROM ({EVENTS_SQL}) WHERE user_id IS NOT NULL AND produce_time IS NOT NULL
), accounts AS (SELECT username, date_trunc('month', created_at)::DATE AS cohort_month FROM site_users)
SELECT cohort_month, datediff('month', cohort_month, month)::INTEGER AS months_after,
  (SELECT count(*) FROM accounts b WHERE b.cohort_month = a.cohort_month)::BIGINT AS accounts, count(*)::BIGINT AS active
FROM accounts a JOIN active ON username = name AND month >= cohort_month GROUP BY cohort_month, month
"""
