"""SQL subqueries and expressions shared across plans."""

ACTIVITY = """(
    SELECT 'feed' AS origin, user_id, time, action, source, ingested_at FROM feed_actions
    UNION ALL
    SELECT 'message', user_id, time, NULL, source, ingested_at FROM message_actions)"""

USER_ACTIVITY = f"(SELECT * FROM {ACTIVITY} WHERE user_id IS NOT NULL)"

DATE = "CAST(time AS DATE)"
WEEK = "CAST(date_trunc('week', time) AS DATE)"
MONTH = "CAST(date_trunc('month', time) AS DATE)"
SLOT = "time_bucket(INTERVAL 15 MINUTE, time)"
GENDER = "CASE WHEN gender = 1 THEN 'male' ELSE 'female' END"
VIEWS = "count(*) FILTER (action = 'view')"
LIKES = "count(*) FILTER (action = 'like')"


def ratio_sql(numerator: str, denominator: str) -> str:
    """Build a SQL division where a positive value over 0 is Infinity and 0 over 0 is null."""
    return f"""CASE WHEN {denominator} <> 0 THEN CAST({numerator} AS DOUBLE) / {denominator}
                    WHEN {denominator} = 0 AND {numerator} > 0 THEN CAST('Infinity' AS DOUBLE) END"""


CTR = ratio_sql(LIKES, VIEWS)
