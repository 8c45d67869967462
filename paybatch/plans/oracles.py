"""DuckDB SQL by query name, stating what a job returns, for checking jobs.

Only queries whose result plain SQL can state exactly have an entry; the
SQL itself lives beside each query's code.
"""

from paybatch.operators.analytics import DUPLICATE_PAYLOAD_COPIES_SQL, LEDGER_LATEST_STATUS_SQL
from paybatch.sources.lots import DISCOVER_LOTS_SQL, PAIR_FILES_SQL
from paybatch.sources.payloads import SCAN_PAYLOADS_SQL

ORACLE_SQL = {
    "scan_payloads": SCAN_PAYLOADS_SQL,
    "discover_lots": DISCOVER_LOTS_SQL,
    "pair_files": PAIR_FILES_SQL,
    "ledger_latest_status": LEDGER_LATEST_STATUS_SQL,
    "duplicate_payload_copies": DUPLICATE_PAYLOAD_COPIES_SQL,
}
