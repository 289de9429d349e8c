"""Dataset description: which wide fields exist, how they unpivot, type and rename.

A spec keeps the data layout in one place so that every operator stays schema independent.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class DatasetSpec:
    """Layout of a wide, per-period dataset and of the long table it becomes.

    identifiers: wide fields repeated on every long row (some end in period-like suffixes but
        are not periods; periods come only from ``periods``).
    metrics: base names of the per-period fields ``{metric}_{period}``.
    periods: period labels, kept as text in the long table.
    types: target type per wide base name: ``float``, ``int``, ``flag`` or ``text``.
    renames: wide base name -> long column name.
    key: long columns that identify a row of the merged table.
    rank_by: long column whose largest value wins inside a key.
    period_column: name of the long column that holds the period label.
    """

    identifiers: tuple[str, ...]
    metrics: tuple[str, ...]
    periods: tuple[str, ...]
    types: dict[str, str]
    renames: dict[str, str]
    key: tuple[str, ...]
    rank_by: str
    period_column: str = "year"
    file_column: str = "file_path"
    extra: dict[str, str] = field(default_factory=dict)

    @property
    def wide_fields(self) -> list[str]:
        """All record fields in record order: identifiers, then metrics period by period."""
        return list(self.identifiers) + [
            f"{m}_{p}" for p in self.periods for m in self.metrics
        ]

    @property
    def raw_schema(self) -> T.StructType:
        """All-text schema of a wide record."""
        return T.StructType([T.StructField(n, T.StringType()) for n in self.wide_fields])

    @property
    def long_columns(self) -> list[str]:
        """Long table layout: renamed identifiers and metrics, then the period column."""
        return [self.renames[n] for n in self.identifiers + self.metrics] + [
            self.period_column
        ]

    @property
    def long_schema(self) -> T.StructType:
        spark_type = {
            "float": T.FloatType(),
            "int": T.IntegerType(),
            "flag": T.BooleanType(),
            "text": T.StringType(),
        }
        fields = [
            T.StructField(self.renames[n], spark_type[self.types.get(n, "text")])
            for n in self.identifiers + self.metrics
        ]
        return T.StructType(fields + [T.StructField(self.period_column, T.StringType())])

    @property
    def tie_break(self) -> list[str]:
        """Columns compared after ``rank_by``, in layout order, excluding key columns."""
        return [
            c
            for c in self.long_columns
            if c not in self.key and c != self.rank_by
        ]


# Field names of the Medicare Part D drug-spending records and their long-table names, in
# record order: six identifiers, then eight metrics that repeat for every year.
SPENDING_IDENTIFIERS = (
    "Brnd_Name",
    "Gnrc_Name",
    "Tot_Mftr",
    "Mftr_Name",
    "CAGR_Avg_Spnd_Per_Dsg_Unt_18_22",
    "Chg_Avg_Spnd_Per_Dsg_Unt_21_22",
)
SPENDING_METRICS = (
    "Tot_Spndng",
    "Tot_Dsg_Unts",
    "Tot_Clms",
    "Tot_Benes",
    "Avg_Spnd_Per_Dsg_Unt_Wghtd",
    "Avg_Spnd_Per_Clm",
    "Avg_Spnd_Per_Bene",
    "Outlier_Flag",
)
SPENDING_YEARS = ("2018", "2019", "2020", "2021", "2022")
SPENDING_RENAMES = {
    "Brnd_Name": "brand_name",
    "Gnrc_Name": "generic_name",
    "Tot_Mftr": "total_manufacturer",
    "Mftr_Name": "manufacturer_name",
    "CAGR_Avg_Spnd_Per_Dsg_Unt_18_22": "cagr_avg_spend_per_dosage_unit_18_22",
    "Chg_Avg_Spnd_Per_Dsg_Unt_21_22": "change_avg_spend_per_dosage_unit_21_22",
    "Tot_Spndng": "total_spending",
    "Tot_Dsg_Unts": "total_dosage_units",
    "Tot_Clms": "total_claims",
    "Tot_Benes": "total_beneficiaries",
    "Avg_Spnd_Per_Dsg_Unt_Wghtd": "avg_spend_per_dosage_unit",
    "Avg_Spnd_Per_Clm": "avg_spend_per_claim",
    "Avg_Spnd_Per_Bene": "avg_spend_per_beneficiary",
    "Outlier_Flag": "outlier_flag",
}
SPENDING_TYPES = {
    "Brnd_Name": "text",
    "Gnrc_Name": "text",
    "Tot_Mftr": "text",
    "Mftr_Name": "text",
    "CAGR_Avg_Spnd_Per_Dsg_Unt_18_22": "float",
    "Chg_Avg_Spnd_Per_Dsg_Unt_21_22": "float",
    "Tot_Spndng": "float",
    "Tot_Dsg_Unts": "int",
    "Tot_Clms": "int",
    "Tot_Benes": "int",
    "Avg_Spnd_Per_Dsg_Unt_Wghtd": "float",
    "Avg_Spnd_Per_Clm": "float",
    "Avg_Spnd_Per_Bene": "float",
    "Outlier_Flag": "flag",
}

SPENDING = DatasetSpec(
    identifiers=SPENDING_IDENTIFIERS,
    metrics=SPENDING_METRICS,
    periods=SPENDING_YEARS,
    types=SPENDING_TYPES,
    renames=SPENDING_RENAMES,
    key=("brand_name", "generic_name", "manufacturer_name", "year"),
    rank_by="total_spending",
)

# Manufacturer name of the all-manufacturer summary row of a drug.
OVERALL = "Overall"

# File names of landed pages: spending_data_{start}_{end}_{YYYY-MM-DD}.json
PAGE_PREFIX = "spending_data_"
