"""DuckDB reference queries for the impression streams' output after all input is processed."""

from nextread.plans.events_sql import LOG_ENVELOPES_SQL, FULL_LOG_CTE
from nextread.plans.features_sql import ITEM_STATISTICS_SQL

STREAM_EXPORT_EVENTS_SQL = f"""
{FULL_LOG_CTE}
SELECT TIMESTAMP '2022-02-01' + to_milliseconds(100 * seq) AS eventTime, * EXCLUDE (seq)
FROM ({LOG_ENVELOPES_SQL})
"""

STREAM_ITEM_STATISTICS_SQL = ITEM_STATISTICS_SQL
