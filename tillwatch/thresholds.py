"""Configurable thresholds for the four training signals."""

from dataclasses import dataclass, fields


@dataclass(frozen=True)
class Thresholds:
    """Thresholds that determine which cashiers are flagged.

    Attributes:
        min_transactions: Minimum sales for a cashier to count towards the check-rate cutoffs.
            Only cashiers with more sales than this are evaluated against them.
        low_percentile: Percentile of cashiers' check rates used as the low cutoff.
        high_percentile: Percentile of cashiers' check rates used as the high cutoff.
        low_floor: Lower bound on the low cutoff, regardless of estate-wide check rates.
        high_ceiling: Upper bound on the high cutoff, regardless of estate-wide check rates.
        min_checks: A pass rate is evaluated only when completed checks exceed this count.
        min_checks_for_high: Minimum completed checks for a pass rate to be flagged as high.
        low_pass_rate: A pass rate below this suggests checks are being logged incorrectly.
        high_pass_rate: A pass rate at or above this is suspiciously high.
        lookback_days: Lookback window for failed audits, measured from the latest sale.
        min_category_transactions: A category is evaluated only when its sales exceed this count.
        category_gap: Deviation from the cashier's overall rate at which a category is flagged.
        category_floor: A category rate at or below this is low regardless of the cashier's rate.
        min_transactions_for_floor: Minimum sales in a category for ``category_floor`` to apply.
    """

    min_transactions: int = 10
    low_percentile: float = 0.05
    high_percentile: float = 0.85
    low_floor: float = 0.05
    high_ceiling: float = 0.50

    min_checks: int = 5
    min_checks_for_high: int = 30
    low_pass_rate: float = 0.80
    high_pass_rate: float = 0.95

    lookback_days: int = 90

    min_category_transactions: int = 5
    category_gap: float = 0.15
    category_floor: float = 0.0
    min_transactions_for_floor: int = 15

    def __post_init__(self) -> None:
        for field in fields(self):
            value = getattr(self, field.name)
            if not isinstance(value, int | field.type):
                raise ValueError(
                    f"{field.name} must be of type {field.type.__name__}: {value!r}"
                )
            if field.type is float and not 0 <= value <= 1:
                raise ValueError(f"{field.name} must lie between 0 and 1, got {value}")
            if field.type is int and value < 0:
                raise ValueError(f"{field.name} must not be negative, got {value}")


DEFAULT_THRESHOLDS = Thresholds()
