"""Reports on the cost, origin and ledger impact of customer returns."""

from lotledger.reports.accounts import (
    account_period_balances,
    account_running_balance,
    approx_account_documents,
    late_postings,
)
from lotledger.reports.charges import adjustment_kinds_by_lot, allocate_memo_charges
from lotledger.reports.credits import (
    credit_account_rollup,
    credits_by_reason_month,
    open_return_aging,
    product_return_margin,
    top_returned_products,
)
from lotledger.reports.currency import credits_in_customer_currency
from lotledger.reports.customers import customer_return_rate, customer_role_credits
from lotledger.reports.goods import (
    frequent_returned_lots,
    lot_return_trace,
    warehouse_return_flows,
)
from lotledger.reports.networks import customer_trading_groups, settlement_groups
from lotledger.reports.settlement import return_accrual_rollforward, return_cycle_times
from lotledger.reports.variance import (
    approx_variance_quantiles,
    variance_threshold_sweep,
)

__all__ = [
    "account_period_balances",
    "account_running_balance",
    "adjustment_kinds_by_lot",
    "allocate_memo_charges",
    "approx_account_documents",
    "approx_variance_quantiles",
    "credit_account_rollup",
    "credits_by_reason_month",
    "credits_in_customer_currency",
    "customer_return_rate",
    "customer_role_credits",
    "customer_trading_groups",
    "frequent_returned_lots",
    "late_postings",
    "lot_return_trace",
    "open_return_aging",
    "product_return_margin",
    "return_accrual_rollforward",
    "return_cycle_times",
    "settlement_groups",
    "top_returned_products",
    "variance_threshold_sweep",
    "warehouse_return_flows",
]
