from hypothesis import HealthCheck, settings

# Use deterministic examples and disable timing checks, which are flaky with a busy Spark session.
settings.register_profile(
    "repeatable",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")
