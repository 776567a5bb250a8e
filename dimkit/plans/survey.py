"""Queries over the XML survey document stored with each person.

The document is parsed once per row with ``from_xml`` against an explicit
schema, surrounding blanks kept. Every element is read as an array, so a repeated
element keeps all its values in document order and a missing one is NULL. With
each value comes what its element says about its namespace; those of other
namespaces are then left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimkit.functions.expressions import fixed_char

SURVEY_ELEMENTS = [
    "TotalPurchaseYTD",
    "Gender",
    "YearlyIncome",
    "Education",
    "Occupation",
    "NumberCarsOwned",
    "TotalChildren",
    "CommuteDistance",
]
NAMESPACE = "urn:example:schemas:individual-survey"
# Set to 1 or 0 on elements with a prefix: whether it stands for the survey's namespace.
MARK = "in-survey"
SURVEY_XML_SCHEMA = ", ".join(f"{e} array<struct<_VALUE string, _xmlns string, `_{MARK}` string>>" for e in SURVEY_ELEMENTS)
XML_OPTIONS = {"ignoreNamespace": "false", "ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}
_IS_SURVEY = rf"""\s*=\s*["']{NAMESPACE}["']"""


def _without_prefixes(text: Column) -> Column:
    """The document with plain names for elements whose prefix is bound to the survey's namespace, and marks on them."""
    prefixes = F.array_join(F.regexp_extract_all(text, F.lit(rf"xmlns:([\w.-]+){_IS_SURVEY}"), F.lit(1)), "|")
    name = F.concat(F.lit("<("), prefixes, F.lit(r"):([\w.-]+)"))
    # An element may bind its prefix anew, to another namespace.
    rebound = F.concat(name, F.lit(rf"(?=[^>]*\sxmlns:\1\s*=)(?![^>]*\sxmlns:\1{_IS_SURVEY})"))
    marked = F.regexp_replace(F.regexp_replace(text, rebound, F.lit(f'<$2 {MARK}="0"')), name, F.lit(f'<$2 {MARK}="1"'))
    return F.when(prefixes == "", text).otherwise(F.regexp_replace(marked, F.concat(F.lit("</(?:"), prefixes, F.lit("):")), F.lit("</")))


def parse_survey(person: DataFrame, column: str = "demographics") -> DataFrame:
    """Persons with a document, plus the struct ``survey`` of the values in the survey's namespace."""
    text = F.col(column)
    root = F.regexp_extract(text, r"<[\w:.-]+[^>]*>", 0)
    default = F.when(root.rlike(rf"\sxmlns{_IS_SURVEY}"), NAMESPACE).otherwise("")
    parsed = person.filter(text.isNotNull()).select(
        "business_entity_id", "last_name", F.from_xml(_without_prefixes(text), SURVEY_XML_SCHEMA, XML_OPTIONS).alias("parsed"), default.alias("default")
    )

    def counts(item: Column) -> Column:
        return F.coalesce(item[f"_{MARK}"] == "1", F.coalesce(item["_xmlns"], F.col("default")) == NAMESPACE)

    values = [F.transform(F.filter(f"parsed.{e}", counts), lambda item: item["_VALUE"]).alias(e) for e in SURVEY_ELEMENTS]
    return parsed.select("business_entity_id", "last_name", F.struct(*values).alias("survey"))


def xml_value(element: str) -> Column:
    """First value of a survey element, NULL when absent."""
    return F.get(F.col(f"survey.{element}"), F.lit(0))


def xml_exists(element: str, needle: str) -> Column:
    """Whether any occurrence of the element contains ``needle`` (case-sensitive)."""
    return F.coalesce(F.exists(F.col(f"survey.{element}"), lambda x: x.contains(needle)), F.lit(False))


def rounded_purchases() -> Column:
    """TotalPurchaseYTD rounded to a whole number, halves away from zero."""
    return xml_value("TotalPurchaseYTD").try_cast("decimal(18,0)")


def survey_attributes(person: DataFrame) -> DataFrame:
    """Typed survey values, one row per person with a document."""
    return parse_survey(person).select(
        "business_entity_id",
        rounded_purchases().alias("total_purchase_ytd"),
        fixed_char(xml_value("Gender"), 1).alias("gender"),
        fixed_char(xml_value("YearlyIncome"), 20).alias("yearly_income"),
        xml_value("Education").alias("education"),
        xml_value("Occupation").alias("occupation"),
        xml_value("NumberCarsOwned").try_cast("int").alias("number_cars_owned"),
        xml_value("TotalChildren").try_cast("int").alias("total_children"),
        xml_value("CommuteDistance").alias("commute_distance"),
    )


def graduate_men(person: DataFrame) -> DataFrame:
    """Respondents with a 'Graduate Degree' education, gender 'M' and purchases of 0 or more."""
    parsed = parse_survey(person)
    return parsed.filter(
        xml_exists("Education", "Graduate Degree") & xml_exists("Gender", "M") & (rounded_purchases() >= 0)
    ).select(
        "business_entity_id",
        "last_name",
        rounded_purchases().alias("total_purchase_ytd"),
        fixed_char(xml_value("Gender"), 1).alias("gender"),
        fixed_char(xml_value("YearlyIncome"), 20).alias("income_range"),
        xml_value("NumberCarsOwned").try_cast("int").alias("number_cars_owned"),
    )


def survey_listing(person: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` qualifying respondents with the smallest ids."""
    return (
        graduate_men(person)
        .orderBy("business_entity_id")
        .limit(n)
        .select("business_entity_id", "last_name", "total_purchase_ytd", "gender", "income_range")
    )


def survey_totals(person: DataFrame) -> DataFrame:
    """Count of qualifying respondents, their rounded purchases and their cars."""
    return graduate_men(person).agg(
        F.count(F.lit(1)).cast("bigint").alias("number_of_customers"),
        F.sum("total_purchase_ytd").cast("decimal(38,0)").alias("purchase_total"),
        F.sum("number_cars_owned").cast("bigint").alias("cars_total"),
    )


def xml_text_count(person: DataFrame, needles: list[str], column: str = "demographics") -> DataFrame:
    """Persons whose document text, tags included, contains each needle: ``(needle, persons)``."""
    counted = person.agg(*[F.count_if(F.col(column).contains(n)).alias(f"n{i}") for i, n in enumerate(needles)])
    pairs = ", ".join(f"'{n}', n{i}" for i, n in enumerate(needles))
    return counted.selectExpr(f"stack({len(needles)}, {pairs}) AS (needle, persons)").select(
        "needle", F.col("persons").cast("bigint")
    )
