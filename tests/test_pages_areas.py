from clicklens.operators import areas, pages
from clicklens.operators.actions import actions_in_range, normalize_actions
from clicklens.params import TaskParams
from tests.builders import action, actions_df, cities_df, products_df
from tests.test_sessions import golden_actions

PARAMS = TaskParams.of(start_date="2026-05-01", end_date="2026-05-03", target_page_flow="1,2,3,5")

CITIES = [
    (0, "甲镇", "华北"),
    (1, "乙镇", "华东"),
    (2, "丙镇", "华东"),
    (3, "丁镇", "华南"),
    (5, "戊镇", "华中"),
    (7, "己镇", "西北"),
    (8, "庚镇", "西南"),
    (9, "辛镇", "东北"),
]


def test_page_split_ratio_golden(spark):
    acts = actions_in_range(golden_actions(spark), PARAMS.start_date, PARAMS.end_date, inclusive=True)
    out = [tuple(r) for r in pages.page_split_ratio(acts, PARAMS.target_page_flow, "t").collect()]
    assert out == [("t", "1_2", 0.4), ("t", "2_3", 0.5), ("t", "3_5", 0.0)]


def test_zero_denominator_gives_null(spark):
    rows = [action("a", 1, "2026-05-02 10:00:00", 1), action("a", 1, "2026-05-02 10:00:01", 2),
            action("a", 1, "2026-05-02 10:00:02", 4), action("a", 1, "2026-05-02 10:00:03", 5)]
    acts = normalize_actions(actions_df(spark, rows))
    out = [tuple(r) for r in pages.page_split_ratio(acts, [1, 2, 3, 4, 5]).collect()]
    assert out == [("1_2", 1.0), ("2_3", 0.0), ("3_4", None), ("4_5", None)]


def test_transitions_order_by_time_then_page(spark):
    rows = [action("a", 1, "2026-05-02 10:00:05", 3), action("a", 1, "2026-05-02 10:00:00", 2),
            action("a", 1, "2026-05-02 10:00:00", 1), action("b", 1, "2026-05-02 10:00:00", 9)]
    acts = normalize_actions(actions_df(spark, rows))
    got = [tuple(r) for r in pages.page_transitions(acts).orderBy("session_id", "seq").collect()]
    assert got == [("a", 1, 1, 2), ("a", 2, 2, 3)]
    paths = {r.session_id: (r.pages, r.path_length) for r in pages.session_page_paths(acts).collect()}
    assert paths == {"a": ([1, 2, 3], 3), "b": ([9], 1)}
    landing = {r.page_id: r.session_count for r in pages.landing_page_counts(acts).collect()}
    assert landing == {1: 1, 9: 1}
    exits = {r.page_id: (r.view_count, r.exit_count) for r in pages.exit_page_rates(acts).collect()}
    assert exits == {1: (1, 0), 2: (1, 0), 3: (1, 1), 9: (1, 1)}


def test_area_top_products_golden(spark):
    acts = golden_actions(spark)
    products = products_df(spark, [(7, "mug", '{"product_status": 0}'), (8, "lamp", '{"product_status": 1}')])
    counts = areas.area_product_clicks(areas.clicks_with_area(areas.product_clicks(acts, PARAMS), cities_df(spark, CITIES)))
    top = areas.area_top_products(counts, products, 3)
    got = sorted((r.area, r.rn, r.product_id, r.click_count, r.city_info, r.product_status, r.area_level) for r in top.collect())
    assert got == [
        ("东北", 1, 8, 1, "9:辛镇", "Third Party", "D_level"),
        ("华东", 1, 7, 2, "1:乙镇,2:丙镇", "Self", "A_level"),
        ("华东", 2, 8, 1, "1:乙镇", "Third Party", "A_level"),
        ("华北", 1, 7, 1, "0:甲镇", "Self", "A_level"),
    ]


def test_unknown_products_take_no_rank(spark):
    rows = [action("a", 1, "2026-05-02 10:00:00", 1, city=1, click=3, product=99)] * 5 + [
        action("b", 1, "2026-05-02 10:00:00", 1, city=1, click=3, product=7)
    ]
    acts = normalize_actions(actions_df(spark, rows))
    products = products_df(spark, [(7, "mug", None)])
    counts = areas.area_product_clicks(areas.clicks_with_area(areas.product_clicks(acts, PARAMS), cities_df(spark, CITIES)))
    top = [(r.product_id, r.rn, r.product_status) for r in areas.area_top_products(counts, products, 3).collect()]
    assert top == [(7, 1, "Third Party")]
