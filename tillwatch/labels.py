"""Signal labels as they appear in tables and exports. Dashboards filter on this exact text."""

NORMAL = "Normal"
UNSCORED = "Unscored - low volume"

VERY_LOW_CHECK_RATE = "Very low - rarely checking ID"
VERY_HIGH_CHECK_RATE = "Very high - checking almost everyone"

LOW_PASS_RATE = "Low pass rate - possible mislogging"
HIGH_PASS_RATE = "High pass rate"
UNSCORED_FOR_HIGH_PASS = "Unscored - insufficient volume for High pass rate check"

BELOW_BASELINE = "Low - below own baseline"
ABOVE_BASELINE = "High - above own baseline"
