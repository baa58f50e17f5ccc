"""Sales extracts, favourites and variety cohorts on small hand-built rows."""

import datetime as dt

from basketry.operators import extracts
from basketry.sources import schemas


def prior(spark, rows):
    """rows: (user, pid, qty, price, dept, order_date); other columns are constants."""
    full = [(u, pid, "name", q, p, "0", "F", "30", dept, "s", "c", "sc", "b", f"o{i}", "prov", d)
            for i, (u, pid, q, p, dept, d) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.SALES_HISTORY)


def test_clean_prior_sales(spark):
    raw = prior(spark, [
        ("u", "a", "1", "10", "D", "05/03/17"),
        ("u", "b", "1", "10", "D", "5/3/17"),
        ("u", "c", "1", "10", "D", "04/30/17"),
        ("u", "d", "1", "10", "D", "12/31/16"),
        ("u", "e", "1", "10", "D", "2017-05-03"),
        ("u", "f", "1", "0", "D", "05/03/17"),
        ("u", "g", "1", "0.5", "D", "05/03/17"),
        ("u", "h", "1", "10", "NULL", "05/03/17"),
        ("u", "i", "1", "10", None, "05/03/17"),
        ("u", "SV000001", "1", "10", "D", "05/03/17"),
        ("u", "j", "", "10", "D", "05/03/17"),
        ("u", "k", "1", "abc", "D", "N/A"),
    ])
    got = {r.product_id: (r.order_date, r.day, r.month, r.year) for r in extracts.clean_prior_sales(raw).collect()}
    assert set(got) == {"a", "b", "c", "g"}
    assert got["b"] == (dt.date(2017, 5, 3), 3, 5, 2017)
    merged_ids = {r.product_id for r in extracts.merge_sales(extracts.clean_prior_sales(raw), conform(spark, [])).collect()}
    assert merged_ids == {"a", "b", "g"}


def conform(spark, rows):
    """rows: (user, year, month, day, pid, price, product)."""
    full = [(u, y, m, d, f"o{i}", "F", "30", pid, "1", p, prod) for i, (u, y, m, d, pid, p, prod) in enumerate(rows)]
    return extracts.conform_current_sales(spark.createDataFrame(full, schemas.SALES_RECENT))


def test_conform_current_sales(spark):
    out = conform(spark, [
        ("u", "2018", "2", "30", "a", "1", "Mug"),
        ("u", "2018", "02", "03", "b", "0", "Mug"),
        ("u", "2018", "1", "1", "c", "1", "Buy 1 GET FREE"),
        ("u", "2018", "1", "1", "d", "1", "get  free mug"),
        ("u", "2018", "1", "1", "e", "1", None),
        (None, "2018", "1", "1", "f", "1", "Mug"),
    ]).collect()
    got = {r.product_id: r.order_date for r in out}
    assert got == {"a": None, "b": dt.date(2018, 2, 3), "d": dt.date(2018, 1, 1)}


def test_merge_collapses_identical_lines(spark):
    a = conform(spark, [("u", "2018", "1", "1", "a", "1", "Mug")])
    b = conform(spark, [("u", "2018", "1", "1", "a", "1", "Mug")])
    empty = extracts.clean_prior_sales(prior(spark, []))
    assert extracts.merge_sales(empty, a.unionByName(b)).count() == 1


def sales(spark, rows):
    return spark.createDataFrame(
        [(u, None, 2018, 1, o, "F", "30", p, "1", "1") for u, o, p in rows],
        "user_id string, order_date date, year int, month int, order_id string, gender string, age string, "
        "product_id string, quantity string, price string",
    )


def test_csv_extracts_clean_like_the_parquet_ones(spark, scratch):
    import os

    from basketry.sources import readers, schemas as sch
    from tests.compare import normalise
    from tests.conftest import data_dir

    for name, cols, clean in (
        ("sales_history", sch.SALES_HISTORY_COLUMNS, extracts.clean_prior_sales),
        ("sales_recent", sch.SALES_RECENT_COLUMNS, extracts.conform_current_sales),
    ):
        parquet = readers.read_table(spark, data_dir("sf0.01"), name)
        csv_path = os.path.join(scratch, f"{name}.csv")
        writer = parquet.select(*reversed(cols)).write.option("header", True)
        writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(csv_path)
        from_csv = readers.read_text_extract(spark, csv_path, cols)
        a = normalise(clean(from_csv).collect())
        b = normalise(clean(parquet).collect())
        assert a == b and sum(a.values()) > 0


def test_merged_history_job_reads_csv_extracts(spark, scratch):
    import os

    from basketry.plans import histories
    from basketry.sources import readers
    from tests.compare import normalise
    from tests.conftest import data_dir

    folder = os.path.join(scratch, "extracts")
    for name in ("sales_history", "sales_recent"):
        df = readers.read_table(spark, data_dir("sf0.01"), name)
        df.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False).csv(os.path.join(folder, f"{name}.csv"))
    from_csv = histories.merged_sales_history(spark, folder, table_path=os.path.join(scratch, "merged"), extract_format="csv")
    expected = histories.merged_sales(spark, data_dir("sf0.01"))
    assert normalise(from_csv.collect()) == normalise(expected.collect())
