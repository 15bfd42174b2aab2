"""Job launch requests: options, validation and connector settings.

Requests are rows of raw arguments; every step here is a Spark job over
them, so a large backlog of requests is checked in parallel. Option values
may hold credentials and are never logged.
"""

from rivulet.plans.launch import (
    catalog_settings,
    connector_settings,
    launch_options,
    validate_requests,
)
from rivulet.plans.start import start_job

__all__ = ["catalog_settings", "connector_settings", "launch_options", "start_job", "validate_requests"]
