"""Rule checks that flag rows without dropping them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def violations(rules: list[tuple[str, Column]]) -> Column:
    """Comma-separated names of the failed rules, in the given order; '' when none.

    A rule whose test evaluates to NULL counts as failed.
    """
    return F.concat_ws(",", *[F.when(~F.coalesce(test, F.lit(False)), F.lit(name))
                              for name, test in rules])


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; NULL when either is NULL or the divisor is 0.

    Both sides are converted to double first: dividing two wide decimals would cut
    the quotient to a handful of decimal places.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
