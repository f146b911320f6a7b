"""Incidence relations from rows to their parts: edges to endpoints, triangles to edges and vertices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from trusswork.plans.joins import LookupTable


@dataclass(frozen=True)
class Incidence:
    """A mapping from each role in a row to the key columns that identify the part in that role."""

    key: tuple[str, ...]
    roles: Mapping[str, tuple[str, ...]]

    @property
    def columns(self) -> list[str]:
        """The distinct key columns across all roles."""
        return list(
            dict.fromkeys(
                name for role_cols in self.roles.values() for name in role_cols
            )
        )

    def explode(self, df: DataFrame, *keep: str) -> DataFrame:
        """Explode each row into one row per part, with the ``keep`` expressions, ``role`` and the part's key."""
        stack_args = ", ".join(
            f"'{role}', {', '.join(role_cols)}"
            for role, role_cols in self.roles.items()
        )
        return df.selectExpr(
            *keep,
            f"stack({len(self.roles)}, {stack_args}) AS (role, {', '.join(self.key)})",
        )

    def attach(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        by: Sequence[str] = (),
        how: str = "inner",
    ) -> DataFrame:
        """Join ``lookup_df`` once per role, renaming each value column ``x`` to ``<role>_x``.

        A semi join keeps rows whose parts all have a match; an anti join keeps rows where none do.
        """
        join_keys = [*by, *self.key]
        value_cols = [column for column in lookup_df.columns if column not in join_keys]
        lookup = LookupTable(lookup_df, self.explode(df, *by).drop("role"))
        for role, role_cols in self.roles.items():
            rename_map = {column: f"{role}_{column}" for column in value_cols} | dict(
                zip(self.key, role_cols)
            )
            df = lookup.join(df, how, rename_map)
        return df

    def attached(self, col_name: str) -> list[str]:
        """Return the role-prefixed column names that :meth:`attach` produces for ``col_name``."""
        return [f"{role}_{col_name}" for role in self.roles]

    def own(self, col_name: str) -> str:
        """Return a SQL expression that selects the attached ``col_name`` for an exploded row's role."""
        cases = " ".join(f"WHEN '{role}' THEN {role}_{col_name}" for role in self.roles)
        return f"CASE role {cases} END"


ENDPOINTS = Incidence(("id",), {"src": ("src",), "dst": ("dst",)})
CORNERS = Incidence(("id",), {"a": ("a",), "b": ("b",), "c": ("c",)})
SIDES = Incidence(
    ("src", "dst"), {"ab": ("a", "b"), "ac": ("a", "c"), "bc": ("b", "c")}
)


def sort_corners(
    df: DataFrame, vertex_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Sort the values of three vertex columns into ``a < b < c``."""
    x, y, z = vertex_cols
    return df.selectExpr(
        *by,
        f"least({x}, {y}, {z}) AS a",
        f"greatest(least({x}, {y}), least(greatest({x}, {y}), {z})) AS b",
        f"greatest({x}, {y}, {z}) AS c",
    )
