"""Parse JSON responses from an external classifier.

Responses use one of two formats, but may be truncated or not be JSON at all::

    {"class": "1", "probability": {"0": 0.1, "1": 0.9}}
    {"prediction": 1, "probability": [0.1, 0.9]}
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    when,
    xxhash64,
)

from cardsift.sources.tables import repartition_for_parsing

_RESPONSES_SCHEMA = (
    "array<struct<class: string, prediction: string, probability: string>>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER_PATTERN = r"\A\s*+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\s*+\z"
_QUOTE_BEFORE_BRACKET_PATTERN = r'"(?=[\[{]|\\u00[57][bB])'


def parse_responses(
    responses_df: DataFrame, column: str = "prediction_result"
) -> DataFrame:
    """Add ``predicted_fraud``, ``fraud_probability`` and ``parsed`` (both are valid). Never raises on bad input."""
    # The parser ignores content after the first value, so wrap the response in an array and append a sentinel
    # that no response can forge. Reading the sentinel back confirms that the response is one complete object.
    sentinel = xxhash64(column).cast("string")
    # Fields are read as strings, so add a leading space to string values that could be mistaken for arrays or objects.
    text = regexp_replace(column, _QUOTE_BEFORE_BRACKET_PATTERN, '" ')
    pair = from_json(
        concat(lit("["), text, lit(',{"class":"'), sentinel, lit('"}]')),
        _RESPONSES_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )
    # Predicate pushdown inlines these expressions into any filter on the predictions, where each repeated
    # reference reruns the upstream parsing. Check the sentinel last, rather than upstream of numeric parsing.
    response = get("_pair", 0)
    is_complete = get("_pair", 1)["class"] == sentinel
    numeric_columns = {
        "_class": _parse_number(coalesce(response["class"], response["prediction"])),
        "_probability": _parse_number(
            _extract_fraud_probability(response["probability"])
        ),
    }
    prediction_columns = {
        "predicted_fraud": when(
            is_complete & col("_class").isin(0.0, 1.0), col("_class").cast("int")
        ),
        "fraud_probability": when(
            is_complete & col("_probability").between(0, 1), col("_probability")
        ),
    }
    return (
        repartition_for_parsing(responses_df)
        .withColumn("_pair", pair)
        .withColumns(numeric_columns)
        .withColumns(prediction_columns)
        .withColumn(
            "parsed",
            col("predicted_fraud").isNotNull() & col("fraud_probability").isNotNull(),
        )
        .drop("_pair", *numeric_columns)
    )


def _extract_fraud_probability(probabilities: Column) -> Column:
    """Extract the value of key "1" from a JSON object, or the second element from a JSON array."""
    object_value = from_json(probabilities, "`1` string")["1"]
    array_value = get(from_json(probabilities, "array<string>"), 1)
    return when(probabilities.startswith("{"), object_value).when(
        probabilities.startswith("["), array_value
    )


def _parse_number(text: Column) -> Column:
    """Parse a double, returning null unless the entire string is a decimal number. Evaluates ``text`` only once."""
    return get(regexp_extract_all(text, lit(_NUMBER_PATTERN), 0), 0).try_cast("double")
