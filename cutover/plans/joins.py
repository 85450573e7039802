"""How the tables of a view hang together: a tree from the root table, and its rows.

The tree decides which rows match which, on a handful of definitions. How each join runs is up to Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.plans.specs import JoinEdge

T = TypeVar("T")


class JoinGraphError(ValueError):
    """A table of the view has no path of edges to the root."""


@dataclass(frozen=True)
class Link:
    """``table`` hangs from ``above`` by ``edge``."""

    table: str
    above: str
    edge: JoinEdge

    @property
    def optional(self) -> bool:
        return self.edge.join_type == "left"


@dataclass(frozen=True)
class JoinTree:
    """Links in joining order, and the ``spare`` edges between tables that other edges join."""

    root: str
    links: tuple[Link, ...]
    spare: tuple[JoinEdge, ...] = ()

    def without_unread(self, read: set[str]) -> JoinTree:
        """Leave out LEFT-joined tables that no live column reads and no kept table needs.

        They can only repeat rows, which a view whose columns of them are Retired must not do.
        """
        kept: list[Link] = []
        for link in reversed(self.links):
            if link.table in read or not link.optional or any(k.above == link.table for k in kept):
                kept.insert(0, link)
        return JoinTree(self.root, tuple(kept), self.spare)

    def rows(self, tables: Mapping[str, DataFrame], use_spare: bool = False) -> DataFrame:
        """Join the tables; each is aliased by its name."""
        def join(left: DataFrame, right: DataFrame, edges: list[JoinEdge], how: str) -> DataFrame:
            return left.join(right, reduce(Column.__and__, map(_matches, edges)), how)

        return self._put_together(lambda name: tables[name].alias(name), join, use_spare)

    def sql(self, relations: Mapping[str, str]) -> str:
        """The same joins as the text of a FROM clause; ``relations`` say what to read for each table."""
        def join(left: str, right: str, edges: list[JoinEdge], how: str) -> str:
            return f"{left}\n{how.upper()} JOIN {right} ON " + " AND ".join(
                f"{e.left_table}.`{e.left_column}` = {e.right_table}.`{e.right_column}`" for e in edges)

        def branch(left: str, right: str, edges: list[JoinEdge], how: str) -> str:
            return join(left, f"({right})" if "JOIN" in right else right, edges, how)

        return self._put_together(lambda name: f"{relations[name]} AS {name}", branch, False)

    def _put_together(self, leaf: Callable[[str], T], join: Callable[[T, T, list[JoinEdge], str], T], use_spare: bool) -> T:
        """Build the joins from ``leaf`` for each table and ``join`` for each link.

        A branch is put together before it meets the table above it. So a large root is joined once for each
        branch, and not once for each table. An inner join below an optional table filters the root's rows too; it
        waits for the root.
        """
        def branch_from(top: str, optional: bool) -> tuple[T, set[str], list[Link]]:
            whole, held, waiting = leaf(top), {top}, []
            for link in (link for link in self.links if link.above == top):
                if optional and not link.optional:
                    waiting.append(link)
                    continue
                branch, names, more = branch_from(link.table, optional or link.optional)
                whole = join(whole, branch, self._edges(link, held, names, use_spare), link.edge.join_type)
                held, waiting = held | names, waiting + more
            return whole, held, waiting

        whole, held, waiting = branch_from(self.root, False)
        while waiting:
            link = waiting.pop(0)
            branch, names, more = branch_from(link.table, False)
            whole = join(whole, branch, self._edges(link, held, names, use_spare), "inner")
            held, waiting = held | names, waiting + more
        return whole

    def _edges(self, link: Link, left: set[str], right: set[str], use_spare: bool) -> list[JoinEdge]:
        spare = self.spare if use_spare else ()
        return [link.edge, *(e for e in spare if {e.left_table, e.right_table} & left and {e.left_table, e.right_table} & right)]


def _matches(edge: JoinEdge) -> Column:
    return F.col(f"{edge.left_table}.{edge.left_column}") == F.col(f"{edge.right_table}.{edge.right_column}")


def join_tree(root: str, tables: set[str], edges: list[JoinEdge]) -> JoinTree:
    """Hang every table from the root by as few edges as possible; earlier edges win.

    Tables are taken in rings: those next to the root, then those next to these, and so on. An edge may be
    walked either way, and its type always applies to the table that it adds.
    """
    links: dict[str, Link] = {}
    ring = [root]
    while ring:
        reach = [
            Link(far, near, edge)
            for near in ring
            for edge in edges
            for far in {edge.left_table: [edge.right_table], edge.right_table: [edge.left_table]}.get(near, [])
        ]
        ring = []
        for link in reach:
            if link.table != root and link.table not in links:
                links[link.table] = link
                ring.append(link.table)
    if apart := sorted(tables - links.keys() - {root}):
        raise JoinGraphError(f"no edges lead from {root} to {', '.join(apart)}")
    used = [link.edge for link in links.values()]
    return JoinTree(root, tuple(links.values()), tuple(e for e in edges if not any(e is u for u in used)))
