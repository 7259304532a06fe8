"""Project-level jobs: quarterly statements and groups of related projects."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hpcledger.functions.periods import QUARTER_COLUMNS
from hpcledger.loaders import dimensions, facts
from hpcledger.loaders.readings import READING_TABLES, load_all_readings
from hpcledger.operators.keyed import latest
from hpcledger.plans.inputs import AS_OF, Inputs, create_store
from hpcledger.reports.quota import SPACE_KEY
from hpcledger.sources.tables import read_directory

logger = logging.getLogger(__name__)

# Dimension values the operator declares before loading. The last quarter's start and end dates are not set yet.
DECLARED_QUARTERS = (
    (2023, "q4", date(2023, 10, 1), date(2023, 12, 19)),
    (2024, "q1", date(2023, 12, 20), date(2024, 3, 31)),
    (2024, "q2", None, None),
)
DECLARED_PROJECTS = {"hub01": "Shared hub"}
DECLARED_USERS = {"svc_flow": "Flow Robot"}


class _QuarterCloseInputs(Inputs):
    """Point-in-time inputs, limited to the records received by the close of each quarter."""

    def table(self, name: str) -> DataFrame:
        df = super().table(name)
        return facts.filter_received_by_close(df) if name in READING_TABLES else df

    def latest_sightings(self) -> DataFrame:
        columns = (
            "record_id",
            "jobid",
            "project",
            "ctime",
            "mtime",
            "ncpus",
            "walltime",
            "received_at",
        )
        return facts.get_jobs_at_quarter_close(
            self.table("job_records").select(*columns)
        )
