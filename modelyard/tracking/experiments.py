"""Look up or create experiments by name."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.tracking.store import ACTIVE, DELETED, RunStore


@dataclass(frozen=True)
class Experiment:
    """An experiment record with its lookup outcome: ``found``, ``created`` or ``refused``."""

    experiment_id: str
    name: str
    artifact_location: str
    lifecycle_stage: str
    outcome: str


def get_or_create_experiment(store: RunStore, name: str) -> Experiment:
    """Get or create the experiment with this exact name. A deleted one has outcome ``refused``.

    A new experiment's id is the largest all-digit id plus one. The id is reserved by file name, so
    a job that loses the race for it retries the lookup instead of storing a duplicate name or id.
    """
    while True:
        experiments = store.table("experiments")
        if existing := experiments.filter(F.col("name") == name).first():
            outcome = "refused" if existing.lifecycle_stage == DELETED else "found"
            return Experiment(**existing.asDict(), outcome=outcome)
        new_id = str(_largest_id(experiments) + 1)
        location = store.path(f"artifacts/{new_id}").absolute
        experiment = Experiment(new_id, name, location, ACTIVE, "created")
        try:
            store.log("experiments", [asdict(experiment)], claim=new_id)
        except FileExistsError:
            continue
        return experiment


def _largest_id(experiments: DataFrame) -> int:
    # Ids can overflow any numeric type, so sort by digit count and then lexicographically.
    digits = F.ltrim("experiment_id", F.lit("0"))
    numeric_id_rows = experiments.filter(F.col("experiment_id").rlike(r"^[0-9]+\z"))
    max_id_row = numeric_id_rows.orderBy(F.length(digits).desc(), digits.desc()).first()
    return int(max_id_row.experiment_id) if max_id_row else -1
