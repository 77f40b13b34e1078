"""Input tables shared by all claim analyses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.recode import fraud_label
from claimrisk.operators.joins import filter_matching_rows


def union_claims(inpatient: DataFrame, outpatient: DataFrame) -> DataFrame:
    """Union both claim tables and add an ``inpatient`` flag; missing columns are null."""
    return inpatient.selectExpr("1 AS inpatient", "*").unionByName(
        outpatient.selectExpr("0 AS inpatient", "*"), allowMissingColumns=True
    )


def get_provider_labels(providers: DataFrame) -> DataFrame:
    """Return each provider with its fraud ``label``: 1, 0, or null if missing or unrecognized."""
    label = (
        fraud_label()
        if "potentialfraud" in providers.columns
        else F.lit(None).cast("int")
    )
    return providers.select("provider", label.alias("label"))


def join_provider_list(aggregates: DataFrame, providers: DataFrame) -> DataFrame:
    """Inner-join per-provider aggregates to the provider list without collecting it to the driver.

    Forces a sort-merge join: IDs compress so well that Spark's file-size estimate would otherwise
    lead it to broadcast millions of rows.
    """
    return aggregates.join(providers.hint("merge"), "provider")


@dataclass(frozen=True)
class Dataset:
    """Unioned claims, beneficiaries and an optional provider list to filter by."""

    claims: DataFrame
    beneficiaries: DataFrame
    providers: DataFrame | None = None

    def of_known_patients(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``beneid`` is in the beneficiaries table."""
        return filter_matching_rows(df, self.beneficiaries, "beneid")

    def of_listed_providers(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``provider`` is in the provider list; a no-op without a list."""
        if self.providers is None:
            return df
        return filter_matching_rows(df, self.providers, "provider")

    def usable(self, df: DataFrame) -> DataFrame:
        """Filter to valid rows: those with a known beneficiary and a listed provider."""
        return self.of_listed_providers(self.of_known_patients(df))
