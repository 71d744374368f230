"""Definitions of the variables that may appear in a stay's log."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from stayrisk.functions.literals import small_table
from stayrisk.functions.readings import is_static_line

# Variables charted once, on admission.
STATIC_VARIABLES = ("Age", "Gender", "Height", "ICUType", "Weight")

# Variables charted any number of times during a stay.
SERIES_VARIABLES = (
    "ALP",
    "ALT",
    "AST",
    "Albumin",
    "BUN",
    "Bilirubin",
    "Cholesterol",
    "Creatinine",
    "DiasABP",
    "FiO2",
    "GCS",
    "Glucose",
    "HCO3",
    "HCT",
    "HR",
    "K",
    "Lactate",
    "MAP",
    "Mg",
    "NIDiasABP",
    "NIMAP",
    "NISysABP",
    "Na",
    "PaCO2",
    "PaO2",
    "Platelets",
    "RespRate",
    "SaO2",
    "SysABP",
    "Temp",
    "TroponinI",
    "TroponinT",
    "Urine",
    "WBC",
    "pH",
)

# The static variable that encodes the care unit, and its code-to-name mapping.
CARE_UNIT_VARIABLE = "ICUType"
CARE_UNITS = {
    1: "Coronary Care Unit",
    2: "Cardiac Surgery Recovery Unit",
    3: "Medical ICU",
    4: "Surgical ICU",
}

MAX_VARIABLES = 1000

# Statistics used as series column prefixes, and names reserved for non-feature columns.
STATISTICS = ("median", "max", "min")
KEY_COLUMNS = (
    "record_id",
    "row_ord",
    "in_hospital_death",
    "mortality_30d",
    "has_log",
    "cohort",
    "y",
    "split",
    "fold",
    "part",
    "setting",
)


@dataclass(frozen=True)
class Variables:
    """Variable names used to build feature columns. Names in the logs must match exactly."""

    static: tuple[str, ...] = STATIC_VARIABLES
    series: tuple[str, ...] = SERIES_VARIABLES

    def __post_init__(self) -> None:
        if len(self.names) > MAX_VARIABLES:
            raise ValueError(
                f"More than {MAX_VARIABLES} variables do not fit a wide table"
            )

    @property
    def names(self) -> tuple[str, ...]:
        return self.static + self.series

    @property
    def series_stems(self) -> tuple[str, ...]:
        """The column name suffix for each series, used after a prefix such as 'max_'."""
        return _disambiguate_column_names(self.series, ())

    @property
    def static_columns(self) -> tuple[str, ...]:
        """The column name for each static variable."""
        series_columns = (
            f"{stat}_{stem}" for stat in STATISTICS for stem in self.series_stems
        )
        return _disambiguate_column_names(self.static, (*KEY_COLUMNS, *series_columns))

    def to_catalog(self, spark: SparkSession) -> DataFrame:
        """Return the variables as a catalog table that `from_catalog` can read."""
        by_kind = {"static": self.static, "timeseries": self.series}
        rows = (
            {"var_name": name, "kind": kind}
            for kind in by_kind
            for name in by_kind[kind]
        )
        return small_table(spark, rows, "var_name string, kind string")

    @classmethod
    def from_catalog(cls, catalog: DataFrame) -> Self:
        """Load variables from a table of `var_name` and `kind` ('static' or 'timeseries')."""
        entries = catalog.select("var_name", "kind").take(MAX_VARIABLES + 1)
        return cls(
            static=tuple(sorted(name for name, kind in entries if kind == "static")),
            series=tuple(sorted(name for name, kind in entries if kind != "static")),
        )

    @classmethod
    def from_logs(cls, lines: DataFrame) -> Self:
        """Infer variables from the logs, treating occurrences in the static block as static."""
        kind = when(is_static_line(), "static").otherwise("timeseries")
        named_lines = lines.where(col("var_name") != "")
        return cls.from_catalog(
            named_lines.select("var_name", kind.alias("kind")).distinct()
        )


def _disambiguate_column_names(
    names: Iterable[str], reserved: Iterable[str]
) -> tuple[str, ...]:
    """Append apostrophes until each name is unique, ignoring case as Spark does for columns."""
    columns, reserved = [], {name.casefold() for name in reserved}
    for name in names:
        while name.casefold() in reserved:
            name += "'"
        reserved.add(name.casefold())
        columns.append(name)
    return tuple(columns)


STANDARD_VARIABLES = Variables()
