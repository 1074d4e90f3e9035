"""The feed's label configuration.

Devices send free-text labels.  A label passes the feed's filter only when it
equals an accepted label byte for byte (case, spaces and Unicode form count),
and it feeds a metric only when it is mapped.  The two lists overlap but are
not equal, so they are kept as separate facts of one catalogue.

The catalogue normally comes from the ``label_catalogue`` table; the default
below is the feed's built-in configuration and is used in tests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Built-in configuration: (label, metric it feeds or None, passes the filter).
DEFAULT_ENTRIES = [
    ("SpO2", "spo2", True),
    ("FR", "resp_rate", True),
    ("FC", "hr", True),
    ("PEEP Setting", "peep", True),
    ("Positive End Expiratory Pressure (PEEP) Setting", "peep", True),
    ("O2 Concentration Setting", "fio2", True),
    ("Inspired O2 (FiO2) Setting", "fio2", True),
    ("Mean airway pressure", "map_value", True),
    ("Mean Airway Pressure", "map_value", True),
    ("Tidal Volume Setting", "setvte", True),
    ("Expiratory Tidal Volume", "vt", True),
    ("Inspiratory Time Setting", "inspiratory_time", True),
    ("P0.1 Airway Pressure", "p01", True),
    ("Peak Airway Pressure", "pip", True),
    ("Pression de crête", "pip", True),
    ("CMV frequency Setting", "ventrate", True),
    ("Measured Frequency", "ventrate", True),
    ("CO2fe", "etco2", True),
    ("PEEP réglée", None, True),
    ("PEEP reglee", None, True),
    ("O2 Concentration measured", None, True),
    ("FiO2 mesuree", "fio2", False),
    ("Expired Tidal Volume", "vt", False),
    ("Pressure Control Level Above PEEP Setting", "ps", False),
]

# Catalogue metric -> snapshot column.  ``ps`` is mapped but has no median.
METRIC_COLUMN = {
    "spo2": "spo2",
    "resp_rate": "resp_rate",
    "hr": "hr",
    "peep": "peep",
    "fio2": "fio2",
    "map_value": "map_value",
    "setvte": "setvte",
    "vt": "vt",
    "inspiratory_time": "inspiratory_time",
    "p01": "p01",
    "pip": "pip",
    "ventrate": "vent_rate",
    "etco2": "etco2",
}

# Metrics whose device value is a percent and travels as a fraction.
PERCENT_METRICS = ("fio2",)

# Metrics that only a ventilated patient produces.
VENTILATOR_METRICS = ("peep", "setvte", "vt", "inspiratory_time", "p01", "pip", "ventrate")

# A catalogue is configuration: its labels are literals in the plan, one set per
# metric that Spark looks a label up in.  That needs a bound, far above what people write.
MAX_LITERAL_LABELS = 50_000


@dataclass(frozen=True)
class Catalogue:
    entries: tuple  # of (label, metric, accepted)

    @staticmethod
    def default() -> "Catalogue":
        return Catalogue(tuple(DEFAULT_ENTRIES))

    @staticmethod
    def from_table(df: DataFrame) -> "Catalogue":
        rows = df.select("label", "metric", "accepted").limit(MAX_LITERAL_LABELS + 1).collect()
        if len(rows) > MAX_LITERAL_LABELS:
            raise ValueError(
                f"label catalogue has more than {MAX_LITERAL_LABELS} rows; it is configuration written by hand"
            )
        return Catalogue(tuple((r.label, r.metric, bool(r.accepted)) for r in rows if r.label is not None))

    @property
    def accepted_labels(self) -> list[str]:
        return sorted({lab for lab, _, ok in self.entries if ok})

    @property
    def labels(self) -> list[str]:
        return sorted({lab for lab, _, _ in self.entries})

    def labels_for(self, metric: str, accepted_only: bool = True) -> list[str]:
        return sorted({lab for lab, m, ok in self.entries if m == metric and (ok or not accepted_only)})

    @property
    def metrics(self) -> list[str]:
        return sorted({m for _, m, _ in self.entries if m is not None})

    def metric_of(self, label_col: Column, accepted_only: bool = False) -> Column:
        """The metric a label feeds, or null: one branch per metric, however many labels there are."""
        expr = F.lit(None).cast("string")
        for metric in self.metrics:
            labels = self.labels_for(metric, accepted_only)
            if labels:
                expr = F.when(label_col.isin(labels), F.lit(metric)).otherwise(expr)
        return expr

    def is_accepted(self, label_col: Column) -> Column:
        return label_col.isin(self.accepted_labels)

    def is_known(self, label_col: Column) -> Column:
        return label_col.isin(self.labels)

    def as_dataframe(self, spark) -> DataFrame:
        from .schemas import LABEL_CATALOGUE

        return spark.createDataFrame(list(self.entries), LABEL_CATALOGUE)
