"""Configure Hypothesis to generate the same examples on every run, regardless of machine load."""

from hypothesis import HealthCheck, settings

settings.register_profile(
    "repeatable",
    max_examples=200,
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")
