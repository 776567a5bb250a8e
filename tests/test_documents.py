import datetime as dt
from decimal import Decimal

from dimkit.plans import export, survey

NS = "urn:example:schemas:individual-survey"


def _people(spark, docs):
    rows = [(i, f"Last{i}", d) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "business_entity_id bigint, last_name string, demographics string")


def _doc(body, prefix=""):
    p = f"{prefix}:" if prefix else ""
    xmlns = f'xmlns{":" + prefix if prefix else ""}="{NS}"'
    import re

    body = re.sub(r"<(/?)(\w+)>", lambda m: f"<{m.group(1)}{p}{m.group(2)}>", body)
    return f"<{p}IndividualSurvey {xmlns}>{body}</{p}IndividualSurvey>"


def test_survey_values_first_element_and_rounding(spark):
    # Made-up survey documents: prefixed, repeated, missing and padded elements.
    docs = [
        _doc("<TotalPurchaseYTD>-0.4</TotalPurchaseYTD><TotalPurchaseYTD>9</TotalPurchaseYTD><Gender>M</Gender>"
             "<YearlyIncome>0-25000</YearlyIncome><Education> Graduate Degree </Education><NumberCarsOwned>2</NumberCarsOwned>"),
        _doc("<TotalPurchaseYTD>2.5</TotalPurchaseYTD><Gender>M</Gender><Education>graduate degree</Education>", "s"),
        _doc("<Gender>M</Gender><Education>Graduate Degree</Education>"),
        None,
        _doc("<TotalPurchaseYTD>-1.5</TotalPurchaseYTD><Gender>MF</Gender><Education>Graduate Degree</Education>"),
    ]
    people = _people(spark, docs)
    attrs = {r.business_entity_id: r for r in survey.survey_attributes(people).collect()}
    assert set(attrs) == {0, 1, 2, 4}
    assert attrs[0].total_purchase_ytd == Decimal(0) and attrs[0].education == " Graduate Degree "
    assert attrs[0].yearly_income == "0-25000".ljust(20) and attrs[0].number_cars_owned == 2
    assert attrs[1].total_purchase_ytd == Decimal(3) and attrs[1].gender == "M"
    assert attrs[2].total_purchase_ytd is None
    assert attrs[4].total_purchase_ytd == Decimal(-2) and attrs[4].gender == "M"
    listed = [r.business_entity_id for r in survey.survey_listing(people).collect()]
    assert listed == [0]
    totals = survey.survey_totals(people).first()
    assert (totals.number_of_customers, totals.purchase_total, totals.cars_total) == (1, Decimal(0), 2)
    counts = {r.needle: r.persons for r in survey.xml_text_count(people, ["Graduate Degree", "IndividualSurvey"]).collect()}
    assert counts == {"Graduate Degree": 3, "IndividualSurvey": 4}


def test_elements_that_declare_a_namespace_of_their_own(spark):
    # Made-up survey documents whose elements bind the default namespace or a prefix anew.
    docs = [
        f'<IndividualSurvey xmlns="{NS}"><Gender xmlns="urn:other">F</Gender><Gender>M</Gender></IndividualSurvey>',
        f'<s:IndividualSurvey xmlns:s="{NS}"><Gender>F</Gender><s:Gender xmlns:s="urn:other">F</s:Gender><s:Gender>M</s:Gender></s:IndividualSurvey>',
        f'<s:IndividualSurvey xmlns:s="{NS}"><Gender>F</Gender><Gender xmlns="{NS}">M</Gender></s:IndividualSurvey>',
        f'<IndividualSurvey xmlns="urn:other"><Gender>F</Gender><q:Gender id="1" xmlns:q="{NS}">M</q:Gender></IndividualSurvey>',
    ]
    assert [r["gender"] for r in survey.survey_attributes(_people(spark, docs)).collect()] == ["M"] * 4


def test_survey_elements_of_other_namespaces_do_not_count(spark):
    # Made-up survey documents that mix namespaces.
    docs = [
        f'<IndividualSurvey xmlns="{NS}" xmlns:o="urn:other"><o:Gender>F</o:Gender><Gender>M</Gender><TotalPurchaseYTD>2.49999999999</TotalPurchaseYTD></IndividualSurvey>',
        f'<s:IndividualSurvey xmlns:s="{NS}"><Gender>F</Gender><s:Gender>M</s:Gender><s:TotalPurchaseYTD>2.5</s:TotalPurchaseYTD></s:IndividualSurvey>',
        "<IndividualSurvey><Gender>F</Gender></IndividualSurvey>",
    ]
    rows = sorted(survey.survey_attributes(_people(spark, docs)).collect())
    assert [(r.gender, r.total_purchase_ytd) for r in rows] == [("M", 2), ("M", 3), (None, None)]


def test_adjacent_purchases_of_one_customer_share_an_object(spark):
    ranked = spark.createDataFrame(
        [(1, "Mo  Quist", "Varde", 5, Decimal("6.1500")), (2, "Mo  Quist", "Varde", 5, Decimal("17.8000")),
         (3, "Bo", None, 8, Decimal("30.0000")), (4, "Mo  Quist", "Varde", 5, Decimal("40.0000"))],
        "rank int, name string, city string, customer_id bigint, purchase decimal(19,4)",
    )
    text = export.nest_adjacent(ranked).first().json
    assert text == (
        '[{"Name":"Mo  Quist","City":"Varde","CustomerID":5,"F":[{"Purchase":6.1500},{"Purchase":17.8000}]},'
        '{"Name":"Bo","CustomerID":8,"F":[{"Purchase":30.0000}]},'
        '{"Name":"Mo  Quist","City":"Varde","CustomerID":5,"F":[{"Purchase":40.0000}]}]'
    )
    assert export.nest_adjacent(ranked.limit(0)).first().json is None


def test_nested_export_sorts_purchases(spark):
    facts = spark.createDataFrame(
        [(1, 7, 10, 1, Decimal("5.0000")), (1, 7, 9, 2, Decimal("5.0000")), (1, 7, 8, 3, Decimal("1.0000"))],
        "c_id bigint, customer_id bigint, sales_order_id bigint, product_id bigint, line_total decimal(19,4)",
    )
    customers = spark.createDataFrame([(1, "Ann", None)], "c_id bigint, name string, city string")
    row = export.nested_purchases(facts, customers).first()
    assert row.json == '{"Name":"Ann","CustomerID":7,"F":[{"Purchase":1.0000},{"Purchase":5.0000},{"Purchase":5.0000}]}'
