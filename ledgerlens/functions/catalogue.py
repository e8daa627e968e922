"""The accounting vocabulary of the engine: which XBRL tags are read, which of them are
reported year-to-date, and how tags combine into the nine financial metrics.

These are parameters, not hard-wired behaviour: every operator that uses them accepts
a replacement (``catalogue=`` or ``mapping=``).
"""

from __future__ import annotations

# The fourteen XBRL tags read from every filing, in catalogue order.
CATALOGUE_TAGS: tuple[str, ...] = (
    "Revenues",
    "SalesRevenueNet",
    "SalesRevenueGoodsNet",
    "CostsAndExpenses",
    "OperatingExpenses",
    "CostOfGoodsSold",
    "NetIncomeLoss",
    "AssetsCurrent",
    "Assets",
    "LiabilitiesCurrent",
    "DeferredTaxLiabilitiesNoncurrent",
    "LongTermDebtNoncurrent",
    "NetCashProvidedByUsedInOperatingActivities",
    "PaymentsToAcquirePropertyPlantAndEquipment",
)

# Tags that filings report year-to-date (cash-flow statement lines); they are converted
# to single quarters before use.
VARIABLE_PERIOD_TAGS: tuple[str, ...] = (
    "NetCashProvidedByUsedInOperatingActivities",
    "PaymentsToAcquirePropertyPlantAndEquipment",
)

# Metric -> alternatives in order of preference; each alternative is a sum of tags.
# The alternative with the strictly largest magnitude wins, earlier ones winning ties.
METRIC_MAPPING: dict[str, tuple[tuple[str, ...], ...]] = {
    "revenue": (("Revenues",), ("SalesRevenueNet",), ("SalesRevenueGoodsNet",)),
    "operating_expense": (
        ("CostsAndExpenses",),
        ("OperatingExpenses",),
        ("CostOfGoodsAndServicesSold",),
        ("CostOfGoodsSold",),
    ),
    "net_income": (("NetIncomeLoss",),),
    "current_assets": (("AssetsCurrent",),),
    "total_assets": (("Assets",),),
    "current_liabilities": (("LiabilitiesCurrent",),),
    "total_liabilities": (
        ("LiabilitiesCurrent", "DeferredTaxLiabilitiesNoncurrent", "LongTermDebtNoncurrent"),
        ("Liabilities",),
    ),
    "operating_cash": (("NetCashProvidedByUsedInOperatingActivities",),),
    "capital_expenditures": (("PaymentsToAcquirePropertyPlantAndEquipment",),),
}

# The nine metric columns of a financial report, in table order.
METRICS: tuple[str, ...] = tuple(METRIC_MAPPING)

# Names used in validation messages, in message order (which differs from column order).
VALIDATION_NAMES: tuple[tuple[str, str], ...] = (
    ("Revenue", "revenue"),
    ("OperatingExpense", "operating_expense"),
    ("NetIncome", "net_income"),
    ("TotalAssets", "total_assets"),
    ("TotalLiabilities", "total_liabilities"),
    ("CurrentAssets", "current_assets"),
    ("CurrentLiabilities", "current_liabilities"),
    ("OperatingCash", "operating_cash"),
    ("CapitalExpenditures", "capital_expenditures"),
)

# Form types the report builder parses: any form containing one of these substrings.
PERIODIC_FORM_MARKERS: tuple[str, ...] = ("10-Q", "10-K")
