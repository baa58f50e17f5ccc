"""Category tree operators.

The department table is an adjacency list. Best-seller reports need each
product style resolved to three category names, read from the top three levels
of the tree; ``department_ancestry`` follows parent links to any depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.runtime import cut_lineage

PATH_COLUMNS = ["level0_id", "level0_name", "level1_id", "level1_name", "level2_id", "level2_name"]
OTHER = "OTHER"


def category_paths(departments: DataFrame) -> DataFrame:
    """Root-down paths of at most three levels.

    One row per root without children, per child without children and per
    (root, child, grandchild); deeper levels and orphaned chains are left out.
    """
    d = departments.select("department_id", "parent_id", "name")
    roots = d.where(F.col("parent_id").isNull()).select(
        F.col("department_id").alias("level0_id"), F.col("name").alias("level0_name")
    )
    children = d.where(F.col("parent_id").isNotNull()).select(
        F.col("parent_id").alias("_p1"), F.col("department_id").alias("level1_id"), F.col("name").alias("level1_name")
    )
    grandchildren = d.where(F.col("parent_id").isNotNull()).select(
        F.col("parent_id").alias("_p2"), F.col("department_id").alias("level2_id"), F.col("name").alias("level2_name")
    )
    paths = roots.join(children, roots.level0_id == children._p1, "left")
    paths = paths.join(grandchildren, paths.level1_id == grandchildren._p2, "left")
    return paths.select(*PATH_COLUMNS)


def add_fallback_paths(paths: DataFrame, departments: DataFrame) -> DataFrame:
    """Paths plus, per root, a path of id 0 at every level carrying the root's local name.

    Rows equal in all six columns collapse, so roots sharing a local name give
    one fallback row. Department 0 therefore resolves to a local root name.
    """
    zero = F.lit(0).cast("int")
    fallback = departments.where(F.col("parent_id").isNull()).select(
        zero.alias("level0_id"), F.col("local_name").alias("level0_name"),
        zero.alias("level1_id"), F.col("local_name").alias("level1_name"),
        zero.alias("level2_id"), F.col("local_name").alias("level2_name"),
    )
    return paths.select(*PATH_COLUMNS).unionByName(fallback).distinct()


def category_paths_with_fallback(departments: DataFrame) -> DataFrame:
    return add_fallback_paths(category_paths(departments), departments)


def style_categories(products: DataFrame, product_groups: DataFrame, paths: DataFrame) -> DataFrame:
    """Three category names per product style.

    A product's group names a department at any level of the tree; every path
    containing that department at any level matches. Each level takes the
    largest name (binary order) over all matches of all the style's products,
    on its own; a level without a name is 'OTHER'.

    The "department at any level" condition is an OR join, which Spark would
    run as a nested loop. Exploding each path into its three (id, names) keys
    turns it into an equi-join; the per-level maxima absorb the duplicates.
    """
    keyed_paths = paths.select(
        F.explode(F.array_distinct(F.array("level0_id", "level1_id", "level2_id"))).alias("department_id"),
        "level0_name", "level1_name", "level2_name",
    ).where(F.col("department_id").isNotNull())
    # One row per department, so that a root's whole subtree doesn't meet each of its products.
    named = keyed_paths.groupBy("department_id").agg(*[F.max(f"level{n}_name").alias(f"level{n}_name") for n in range(3)])
    groups = product_groups.select("group_id", "department_id")
    styles = products.where(F.col("style_id").isNotNull()).select("style_id", "group_id")
    matched = (
        styles.join(groups, "group_id", "left")
        .join(named, "department_id", "left")
    )
    agg = matched.groupBy("style_id").agg(
        F.max("level0_name").alias("category"),
        F.max("level1_name").alias("category_l1"),
        F.max("level2_name").alias("category_l2"),
    )
    return agg.select(
        "style_id",
        *[F.coalesce(F.col(c), F.lit(OTHER)).alias(c) for c in ("category", "category_l1", "category_l2")],
    )


def department_ancestry(departments: DataFrame) -> DataFrame:
    """Root, depth and root-down id path of every department, at any depth.

    Pointer jumping: every department starts with the path [itself] and a
    pointer to its parent. Each round joins the table with itself on that
    pointer and prepends the parent's whole path, so the covered chain doubles
    and the rounds grow with the logarithm of the depth. A chain closes at a
    root; it fails (NULL root, depth and path) when a parent is missing, when a
    failed chain is reached, or when the joined paths share a department (a
    cycle). Paths never exceed the number of departments, so the rounds end.
    """
    links = departments.select("department_id", "parent_id").dropDuplicates(["department_id"])
    state = links.select(
        "department_id",
        F.col("parent_id").alias("next"),
        F.array(F.col("department_id")).alias("path"),
        F.when(F.col("parent_id").isNull(), F.lit("root")).otherwise(F.lit("open")).alias("status"),
    )
    while state.where(F.col("status") == "open").limit(1).count() > 0:
        top = state.select(
            F.col("department_id").alias("_top"),
            F.col("next").alias("_next"),
            F.col("path").alias("_path"),
            F.col("status").alias("_status"),
        )
        step = state.join(top, (F.col("status") == "open") & (F.col("next") == F.col("_top")), "left")
        is_open = F.col("status") == "open"
        missing = is_open & F.col("_top").isNull()
        cycle = is_open & ~missing & (F.size(F.array_intersect("_path", "path")) > 0)
        failed = missing | cycle | (is_open & (F.col("_status") == "broken"))
        status = (
            F.when(~is_open, F.col("status"))
            .when(failed, F.lit("broken"))
            .when(F.col("_status") == "root", F.lit("root"))
            .otherwise(F.lit("open"))
        )
        extend = is_open & ~failed
        # Written out each round: the table joins itself, so its plan would double otherwise.
        state = cut_lineage(step.select(
            "department_id",
            F.when(extend, F.col("_next")).otherwise(F.col("next")).alias("next"),
            F.when(extend, F.concat("_path", "path")).otherwise(F.col("path")).alias("path"),
            status.alias("status"),
        ))
    ok = F.col("status") == "root"
    return state.select(
        "department_id",
        F.when(ok, F.col("path")[0]).alias("root_id"),
        F.when(ok, F.size("path") - 1).cast("int").alias("depth"),
        F.when(ok, F.col("path")).alias("path"),
    )
