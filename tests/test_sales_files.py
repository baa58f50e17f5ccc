"""CSV files of sales extracts, read back from what Python's csv module writes."""

import csv
import io

from basketry.plans.sales_files import loaded, parse_files, sales_files_load
from tests.conftest import data_dir

EARLIER = ["order_date", "pid", "product_name", "user_id", "order_id", "sale_order_gmv", "sale_order_pay_quantity", "gender", "age"]
# Made-up sales records, some of them awkward to quote.
ROWS = [
    ["5/7/17", "AB000001", 'pan, 12" "large"\nblue', "7", "1", "9.50", "1", "F", "30"],
    ["13/40/17", "AB000002", "back\\slash", " 8 ", "2", "0", "2", "M", "41"],
    ["12/31/17", "AB000003", "Größe, 日本\r\nzwei", "9", "3", "1", "1", "U", "x"],
]


def written(header, rows, **style):
    out = io.StringIO(newline="")
    csv.writer(out, **style).writerows([header, *rows])
    return out.getvalue()


def load(spark, files):
    records = parse_files(spark.createDataFrame(files, "file_name string, content string")).cache()
    return sorted(map(tuple, loaded(records).drop("file_name").collect()), key=str), records.where("broken IS NOT NULL").collect()


def test_style_and_column_order_do_not_matter(spark):
    plain, broken = load(spark, [("a", written(EARLIER, ROWS))])
    assert len(plain) == 3 and not broken
    assert {r[6] for r in plain} == {r[2] for r in ROWS}
    assert [str(r[1]) for r in sorted(plain, key=lambda r: r[2])] == ["2017-05-07", "None", "2017-12-31"]
    turned = written(EARLIER[::-1], [r[::-1] for r in ROWS], quoting=csv.QUOTE_ALL, lineterminator="\n").rstrip("\n")
    assert load(spark, [("b", turned)]) == (plain, [])


def test_empty_fields_and_broken_records(spark):
    header = "user_id,year,month,day,order_id,gender,age,pid,quantity,price,product\n"
    body = '"",2018,2,30,5,,"",P1,1,2,\n1,2018,2,3,5,M,20,P2,1,2,"",more\n\n1,2\n,2018,6,9,6,F,,P3,,,"x"'
    good, broken = load(spark, [("r", header + body), ("empty", ""), ("null", None), ("header", header)])
    by_product = {r[5]: r for r in good}
    assert by_product["P1"] == ("", None, "5", None, "", "P1", None, "1", "2")
    assert str(by_product["P3"][1]) == "2018-06-09" and by_product["P3"][0] is None and by_product["P3"][7:] == (None, None)
    assert [(r.record_no, len(r.broken)) for r in broken] == [(2, 12), (3, 0), (4, 2)]


def test_a_rerun_replaces_table_and_quarantine(spark, scratch):
    paths = f"{scratch}/table", f"{scratch}/rejects"
    counts = []
    for _ in range(2):
        table = sales_files_load(spark, data_dir("sf0.001"), *paths)
        counts.append((table.count(), spark.read.parquet(paths[1]).count()))
    assert counts[0] == counts[1] and counts[0][0] > 0
