"""Recover spec values from text formats that the parsing rules miss.

No manual labels are needed: values parsed by the corrected rules serve as weak supervision. A classifier is trained
on each number's context words and magnitude, then applied to the numbers that the rules did not parse.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speclake.functions.corrected import GIGABYTES_PER_UNIT, corrected_attributes
from speclake.learning.attributes import log_bucket
from speclake.learning.fields import unpivot_text_fields, words
from speclake.learning.token_models import fit_classifier
from speclake.operators.joins import join_lookup
from speclake.operators.ordering import first_per_group
from speclake.schemas import ATTRIBUTE_GROUPS
from speclake.sources.scratch import materialize

# Attributes to recover and their possible unit conversion factors.
UNIT_FACTORS = {
    "storage_ram": tuple(GIGABYTES_PER_UNIT.values()),
    "storage_hdd": tuple(GIGABYTES_PER_UNIT.values()),
    "battery_capacity": (1.0,),
    "battery_watts": (1.0,),
    "display_inch": (1.0,),
    "display_width": (1.0,),
    "display_height": (1.0,),
}
FIELD_BY_ATTRIBUTE = {
    name: field
    for field, names in ATTRIBUTE_GROUPS.items()
    for name in names
    if name in UNIT_FACTORS
}

NUMBER_PATTERN = r"[0-9]++(?:,[0-9]{3}(?![0-9]))*+(?:\.[0-9]++)?"
UNRELATED_LABEL = "unrelated"
UNIT_TOKEN_PREFIX = "next:"


def recover_spec_values(raw_df: DataFrame, min_confidence: float = 0.9) -> DataFrame:
    """Return one row per raw row and `attribute` that the corrected rules miss but the model finds in its field.

    `value` uses corrected-mode units. Numbers followed by a unit not seen in training, such as `cm`, are skipped
    because the conversion factor is unknown. Numbers outside the range of the parsed values are also skipped.
    """
    key_cols = ["column_name", "value_text"]
    candidates_df = materialize(
        _extract_number_candidates(
            unpivot_text_fields(raw_df)
            .groupBy(*key_cols)
            .agg(F.count("*").alias("weight"))
        )
    )
    train_df = candidates_df.where(F.col("label").isNotNull())
    model = fit_classifier(train_df.select("tokens", "label", "weight"))
    ranges_df = (
        train_df.groupBy("label")
        .agg(F.min("number"), F.max("number"))
        .toDF("prediction", "lowest", "highest")
    )

    unit_token = F.col("tokens")[0]
    unmatched_df = model.with_known(
        candidates_df.where(~F.col("claimed")), "unit_is_known", unit_token
    )
    convertible_df = unmatched_df.where(
        F.col("unit_is_known")
        | ~unit_token.rlike(rf"(?U)\A{UNIT_TOKEN_PREFIX}\p{{Alpha}}")
    )
    attribute, factor = (
        F.substring_index("prediction", "*", count) for count in (1, -1)
    )
    predictions_df = (
        join_lookup(
            model.predict(convertible_df, ["tokens"], F.col("tokens")),
            materialize(ranges_df),
            ["prediction"],
        )
        .where(F.col("number").between(F.col("lowest"), F.col("highest")))
        .where(
            F.array_contains("missed", attribute)
            & (F.col("confidence") >= min_confidence)
        )
        .withColumns(
            {
                "attribute": attribute,
                "value": F.col("number") * factor.try_cast("double"),
            }
        )
    )
    top_predictions_df = first_per_group(
        predictions_df, [*key_cols, "attribute"], [F.desc("confidence"), "index"]
    )
    result_struct = F.struct(
        "attribute", "value", F.round("confidence", 4).alias("confidence")
    )
    lookup_df = materialize(
        top_predictions_df.groupBy(*key_cols).agg(
            F.collect_list(result_struct).alias("findings")
        )
    )
    recovered_df = join_lookup(unpivot_text_fields(raw_df), lookup_df, key_cols)
    return recovered_df.select(
        "row_id", F.inline("findings"), F.col("value_text").alias("source_text")
    )


def _extract_number_candidates(texts_df: DataFrame) -> DataFrame:
    """Explode each text into one row per number, with its `tokens`, `missed` attributes and `label` if unambiguous.

    A number is labeled `attribute*factor` if it occurs once in the text and matches exactly one parsed value. An
    unmatched number is labeled `unrelated` only if no attributes were missed; otherwise it could be a missed value.
    """
    text = F.col("value_text")
    rules = corrected_attributes()
    parsed_df = texts_df.withColumns(
        dict.fromkeys(FIELD_BY_ATTRIBUTE.values(), text)
    ).withColumns({n: rules[n] for n in UNIT_FACTORS})
    missed_attributes = [
        F.when(
            (F.col("column_name") == FIELD_BY_ATTRIBUTE[name]) & F.col(name).isNull(),
            name,
        )
        for name in UNIT_FACTORS
    ]
    number_strings = F.regexp_extract_all(text, F.lit(NUMBER_PATTERN), 0)
    values = F.transform(
        number_strings, lambda digits: F.replace(digits, F.lit(",")).cast("double")
    )
    candidates_df = parsed_df.withColumns(
        {
            "missed": F.array_compact(F.array(*missed_attributes)),
            "numbers": values,
            "between": F.transform(F.split(text, NUMBER_PATTERN), words),
        }
    ).select("*", F.posexplode(values).alias("index", "number"))

    number = F.col("number")
    label_exprs = [
        F.when(number * k == F.col(name), f"{name}*{k}")
        for name, factors in UNIT_FACTORS.items()
        for k in factors
    ]
    matched_labels = F.array_compact(F.array(*label_exprs))
    is_unique = F.size(F.filter("numbers", lambda x: x == number)) == 1
    label = F.when((F.size(matched_labels) == 1) & is_unique, matched_labels[0]).when(
        F.size(matched_labels) + F.size("missed") == 0, UNRELATED_LABEL
    )
    return candidates_df.select(
        *texts_df.columns,
        "missed",
        "index",
        "number",
        _context_tokens().alias("tokens"),
        (F.size(matched_labels) > 0).alias("claimed"),
        label.alias("label"),
    )


def _context_tokens() -> Column:
    """Build a number's feature tokens: two words on each side, log bucket and integer flag. The unit comes first."""
    words_after = F.col("between")[F.col("index") + 1]
    words_before = F.reverse(F.col("between")[F.col("index")])
    features = {
        UNIT_TOKEN_PREFIX: F.get(words_after, 0),
        "then:": F.get(words_after, 1),
        "previous:": F.get(words_before, 0),
        "earlier:": F.get(words_before, 1),
        "size:": log_bucket("number").cast("string"),
        "whole:": (F.col("number") % 1 == 0).cast("string"),
    }
    return F.array(
        *[
            F.concat_ws("", F.lit(prefix), feature)
            for prefix, feature in features.items()
        ]
    )
