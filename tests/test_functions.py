import pytest
from pyspark.sql import functions as F

from clicklens.functions import columns as C


def _eval(spark, values, fn, ddl="v string", by_name=False):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn("v" if by_name else F.col("v"))).collect()]


def test_action_time_accepts_unpadded_hour_only_form(spark):
    out = _eval(
        spark,
        ["2026-05-03 9:04:05", "2026-05-03 09:04:05", "2026-05-03T04:05", "N/A", None, "2026-05-03 24:00:00", ""],
        C.parse_action_time,
    )
    assert [None if v is None else v.isoformat() for v in out] == [
        "2026-05-03T09:04:05",
        "2026-05-03T09:04:05",
        None,
        None,
        None,
        None,
        None,
    ]


def test_id_list_trims_drops_junk_and_keeps_repeats(spark):
    out = _eval(spark, ["1,2,3", "5, 6", "7,7,", "", None, "x,8", " , ", "99999999999999999999,4", "+3,-2"], C.id_list, by_name=True)
    assert out == [[1, 2, 3], [5, 6], [7, 7], None, None, [8], [], [4], [3, -2]]


@pytest.mark.parametrize(
    "text,expected",
    [
        ('{"product_status": 0}', "Self"),
        ('{"product_status": "0"}', "Self"),
        ('{"product_status": 0.0}', "Self"),
        ('{"product_status": 1}', "Third Party"),
        ('{"product_status": "0.0"}', "Third Party"),
        ('{"product_status": 0.5}', "Third Party"),
        ('{"product_status": null}', "Third Party"),
        ('{"meta": {"product_status": 0}, "product_status": 1}', "Third Party"),
        ('{"meta": {"product_status": 0}}', "Third Party"),
        ('{"weight_g": 12}', "Third Party"),
        ("{product_status: 0", "Third Party"),
        ("", "Third Party"),
        (None, "Third Party"),
        ('[{"product_status": 0}]', "Third Party"),
        ('{"product_status": "0", "vendor_tier": 2}', "Self"),
    ],
)
def test_product_status(spark, text, expected):
    assert _eval(spark, [text], C.product_status) == [expected]


def test_rounded_share_rounds_half_up_from_exact_fraction(spark):
    df = spark.createDataFrame([(29, 200), (1, 3), (2, 3), (1, 8), (0, 0), (5, 0)], "n long, t long")
    out = [r[0] for r in df.select(C.rounded_share("n", "t")).collect()]
    assert out == [0.15, 0.33, 0.67, 0.13, 0.0, 0.0]


def test_visit_buckets_boundaries(spark):
    values = [0, 1, 3, 4, 6, 7, 9, 10, 29, 30, 59, 60, 179, 180, 599, 600, 1799, 1800]
    out = _eval(spark, values, C.visit_bucket, "v long", by_name=True)
    assert out[0] is None
    counts = {}
    for b in out[1:]:
        counts[b] = counts.get(b, 0) + 1
    assert counts == {"30m": 1, **{name: 2 for name, _, _ in C.VISIT_BUCKETS if name != "30m"}}


def test_step_buckets_boundaries(spark):
    values = [1, 3, 4, 6, 7, 9, 10, 29, 30, 60, 61]
    counts = {}
    for b in _eval(spark, values, C.step_bucket, "v long", by_name=True):
        counts[b] = counts.get(b, 0) + 1
    assert counts == {"60": 1, "1_3": 2, "4_6": 2, "7_9": 2, "10_30": 2, "30_60": 2}


def test_area_levels_compare_exactly(spark):
    out = _eval(spark, ["华北", "华东", "华南", "华中", "西北", "西南", "东北", "海外", " 华北", None], C.area_level)
    assert out == ["A_level", "A_level", "B_level", "B_level", "C_level", "C_level", "D_level", "D_level", "D_level", "D_level"]


def test_keyword_normalization(spark):
    out = _eval(spark, ["  Phone  Case ", "phone case", "PHONE\tCASE", "   ", "Café"], C.normalized_keyword)
    assert out == ["phone case", "phone case", "phone case", "", "café"]
