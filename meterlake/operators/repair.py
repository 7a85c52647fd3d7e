"""Impute charges that are missing from the source trip files.

A trip's total is the sum of its charges, so the total minus the known charges is attributed to the
missing ones. Totals don't always reconcile, so a remainder is accepted only if it has the total's
sign and, for a fixed-tariff charge, is zero or that tariff. All other trips are left unchanged.
"""

import itertools
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.column_names import escape_name, internal
from meterlake.functions.values import all_of
from meterlake.operators.quality import AMOUNT_TOLERANCE
from meterlake.schemas import CHARGE_COLUMNS

# Fees that are either not charged at all or charged at a fixed tariff.
FLAT_FEES = {"congestion_surcharge": 2.5, "airport_fee": 1.75}
TARIFFS = FLAT_FEES | {"mta_tax": 0.5, "improvement_surcharge": 1.0}

_REST, _ABSENT, _FEES = map(internal, ("rest", "absent", "fees"))


def _sum_amounts(amounts: list[Column]) -> Column:
    return reduce(operator.add, amounts)


def impute_missing_amounts(trips: DataFrame) -> DataFrame:
    """Impute null amounts that can be derived from the others, and record the rule used in ``fix``.

    - ``total_from_charges``: only the total is missing.
    - ``charge_from_total``: exactly one charge is missing and the remainder is plausible for it.
    - ``fees_from_tariff``: only the flat fees are missing, and exactly one combination of their
      tariffs sums to the remainder.

    If no rule applies, ``fix`` is null and the row is unchanged.
    """
    trips = trips.withColumnRenamed("fix", escape_name("fix"))
    total = F.col("total_amount")
    known_sum = _sum_amounts([F.coalesce(name, F.lit(0.0)) for name in CHARGE_COLUMNS])
    null_count = _sum_amounts(
        [F.col(name).isNull().cast("int") for name in CHARGE_COLUMNS]
    )
    with_remainder_df = trips.withColumns(
        {_REST: F.round(total - known_sum, 2), _ABSENT: null_count}
    )

    remainder = F.col(_REST)
    null_count = F.col(_ABSENT)
    only_fees_missing = (null_count == len(FLAT_FEES)) & all_of(
        F.col(fee).isNull() for fee in FLAT_FEES
    )
    imputed_fees = F.coalesce(
        *(
            F.when(
                only_fees_missing
                & (
                    F.abs(remainder - F.signum(total) * sum(tariffs)) < AMOUNT_TOLERANCE
                ),
                F.struct(
                    *(
                        (F.signum(total) * t).alias(fee)
                        for fee, t in zip(FLAT_FEES, tariffs)
                    )
                ),
            )
            for tariffs in itertools.product(
                *((0.0, tariff) for tariff in FLAT_FEES.values())
            )
        )
    )
    matches_tariff = all_of(
        F.col(name).isNotNull() | F.abs(remainder).isin(0.0, tariff)
        for name, tariff in TARIFFS.items()
    )
    is_plausible = (
        (null_count == 1)
        & (remainder * total >= 0)
        & (F.abs(remainder) <= F.abs(total))
        & matches_tariff
    )
    applied_rule = (
        F.when(total.isNull() & (null_count == 0), "total_from_charges")
        .when(is_plausible, "charge_from_total")
        .when(F.col(_FEES).isNotNull(), "fees_from_tariff")
    )

    def impute_charge(name: str) -> Column:
        tariff_fallback = [F.col(_FEES)[name]] if name in FLAT_FEES else []
        return F.coalesce(name, F.when(is_plausible, remainder), *tariff_fallback)

    amounts = {name: impute_charge(name) for name in CHARGE_COLUMNS}
    amounts["total_amount"] = F.coalesce(
        total, F.when(null_count == 0, F.round(known_sum, 2))
    )
    return (
        with_remainder_df.withColumn(_FEES, imputed_fees)
        .withColumns({"fix": applied_rule, **amounts})
        .drop(_REST, _ABSENT, _FEES)
    )
