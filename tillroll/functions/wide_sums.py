"""Exact high-precision sums with the performance of ``bigint`` sums.

Spark deserializes and reserializes a sum of more than 18 digits for every input row. To avoid this,
values are split into nine-digit limbs, which are summed separately and recombined after aggregation.
A limb sum cannot overflow with fewer than 900 million values, even at the maximum magnitude.
"""

from dataclasses import dataclass

_LIMB_BASE = 10**9


@dataclass(frozen=True)
class WideSum:
    """A named sum of integers or, if ``is_money``, of amounts with up to 26 digits and two decimal places."""

    name: str
    is_money: bool = True

    @property
    def columns(self) -> list[str]:
        """The limb column names, least significant first."""
        return [f"{self.name}_{index}" for index in range(3 if self.is_money else 2)]

    def cut(self, expr: str) -> dict[str, str]:
        """Split a value into limb expressions, keyed by column name. All limbs are null if the value is null."""
        limbs = [f"{expr} % {_LIMB_BASE}", f"{expr} DIV {_LIMB_BASE}"]
        if self.is_money:
            mid_weight = _LIMB_BASE // 100
            high_weight = _LIMB_BASE**2 // 100
            fits_one_limb = f"try_cast({expr} AS decimal(9,2)) IS NOT NULL"
            limbs = [
                f"bigint(coalesce(try_cast({expr} AS decimal(9,2)), CAST({expr} % {mid_weight} AS decimal(9,2))) * 100)",
                f"if({fits_one_limb}, 0L, {expr} % {high_weight} DIV {mid_weight})",
                f"if({fits_one_limb}, 0L, {expr} DIV {high_weight})",
            ]
        return dict(zip(self.columns, limbs, strict=True))

    @property
    def whole(self) -> str:
        """The expression that recombines the limb columns into the full value."""
        weights = (
            ["0.01", f"{_LIMB_BASE // 100}BD", f"{_LIMB_BASE**2 // 100}BD"]
            if self.is_money
            else ["1BD", f"{_LIMB_BASE}BD"]
        )
        scale = 2 if self.is_money else 0
        terms = [
            f"CAST({column} * {weights[index]} AS decimal(38,{scale}))"
            for index, column in enumerate(self.columns)
        ]
        return f"({' + '.join(terms)})"


def build_sum_aggregates(*wide_sums: WideSum) -> dict[str, str]:
    """Build a ``sum`` aggregate for every limb column of the given sums."""
    return {
        column: f"sum({column})"
        for wide_sum in wide_sums
        for column in wide_sum.columns
    }
