"""Column names of the sales fact table and checks on raw input columns."""

from __future__ import annotations

YEAR = "YEAR"
MONTH = "MONTH"
SUPPLIER = "SUPPLIER"
ITEM_CODE = "ITEM_CODE"
ITEM_DESCRIPTION = "ITEM_DESCRIPTION"
ITEM_TYPE = "ITEM_TYPE"
RETAIL_SALES = "RETAIL_SALES"
RETAIL_TRANSFERS = "RETAIL_TRANSFERS"
WAREHOUSE_SALES = "WAREHOUSE_SALES"
TOTAL_SALES = "TOTAL_SALES"
YEAR_MONTH = "YEAR_MONTH"
NET_RETAIL_SALES = "NET_RETAIL_SALES"

# The nine columns every sales input must carry, in their canonical order.
REQUIRED_COLUMNS = (
    YEAR,
    MONTH,
    SUPPLIER,
    ITEM_CODE,
    ITEM_DESCRIPTION,
    ITEM_TYPE,
    RETAIL_SALES,
    RETAIL_TRANSFERS,
    WAREHOUSE_SALES,
)
KEY_COLUMNS = (ITEM_CODE, YEAR, MONTH)
MEASURE_COLUMNS = (RETAIL_SALES, RETAIL_TRANSFERS, WAREHOUSE_SALES)
DERIVED_COLUMNS = (TOTAL_SALES, YEAR_MONTH, NET_RETAIL_SALES)
# The twelve columns of a cleaned row, before any extra input columns.
CLEAN_COLUMNS = REQUIRED_COLUMNS + DERIVED_COLUMNS
INTEGER_COLUMNS = (YEAR, MONTH)
TEXT_COLUMNS = (SUPPLIER, ITEM_CODE, ITEM_DESCRIPTION, ITEM_TYPE)
ITEM_KEY = (ITEM_CODE, ITEM_DESCRIPTION, ITEM_TYPE, SUPPLIER)


def normalize_name(name: str) -> str:
    """Header rule: strip surrounding white space, spaces to '_', upper-case."""
    return name.strip().replace(" ", "_").upper()


def check_required(columns, required=REQUIRED_COLUMNS) -> None:
    """Raise ValueError naming required columns that are missing."""
    present = set(columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"sales input lacks required columns: {', '.join(missing)}")
