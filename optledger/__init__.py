"""Contact-consent tables, data quality checks and reports for phone, SMS and email, built on Spark."""

from optledger.plans.build import build
from optledger.plans.settings import BuildSettings, Reload
from optledger.plans.warehouse import Warehouse
from optledger.session import create_session
from optledger.sources.landing import CatalogLanding, Landing

__all__ = [
    "BuildSettings",
    "CatalogLanding",
    "Landing",
    "Reload",
    "Warehouse",
    "build",
    "create_session",
]
__version__ = "0.1.0"
