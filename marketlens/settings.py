"""Constants and defaults shared by all jobs."""

from datetime import date, datetime

# Jobs never read the system clock. This shop-local time is used as "now" unless the caller passes `as_of`.
DEFAULT_AS_OF = datetime(2024, 3, 31, 8, 0)

# Load date of the stored tables, unless the caller passes `loaded_on`.
DEFAULT_LOADED_ON = date(2024, 3, 1)

# Default order line table for dashboards. Callers can override it with `lines`, e.g. 'unified_orders'.
LEDGER_TABLE = "order_ledger"

# Platform labels in the order ledger. HOMEPAGE denotes a Cafe24 mall, which is the seller's own storefront.
ABLY = "ABLY"
HOMEPAGE = "Homepage"
SMART_STORE = "스마트스토어"
PLATFORMS = (ABLY, HOMEPAGE, SMART_STORE)

# Label for the grand total over all rows, regardless of platform.
ALL = "ALL"

# Marketplaces on which a seller can connect an account, as they appear in the accounts table.
ACCOUNT_PLATFORMS = ("ably", "cafe24")

# Matches the Ably status of a cancelled or returned order line.
CANCELLED_OR_RETURNED_PATTERN = "취소|반품"

# Cafe24 product numbers, category numbers and order ids are scoped to this composite key.
MALL_KEY = ("user_id", "mall_id")
