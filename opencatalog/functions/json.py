"""JSON parsing options and the explicit schemas of catalog documents.

Catalog JSON is never schema-inferred.  Sub-documents that must be kept as
JSON text are declared as strings: Spark then returns their raw JSON text, so
a document is parsed once and its parts are parsed again only when needed.
Catalyst prunes the declared schemas down to the fields a query uses.
"""

from __future__ import annotations

from pyspark.sql.types import ArrayType, StringType, StructField, StructType

CORRUPT_COLUMN = "_corrupt"

# A private-use character: a name that no document uses.
MARK = "\ue000"

# Strict JSON: no single quotes, no NaN or Infinity; malformed text is flagged in
# the corrupt-record column instead of failing the job.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Same options for parsing text already known to be valid (no corrupt column).
LENIENT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


# Top level of a catalog page: each element of results kept as JSON text.
CATALOG_PAGE_TEXT = StructType(
    [StructField("results", ArrayType(StringType())), StructField(CORRUPT_COLUMN, StringType())]
)

# An envelope with its sub-documents kept as JSON text.
ENVELOPE_TEXT = StructType(
    _strings("resource", "classification", "metadata", "permalink", "link", "owner", "creator")
)

# A catalog page whose envelopes are parsed straight into sub-document texts.
ENVELOPE_PAGE = StructType(
    [StructField("results", ArrayType(ENVELOPE_TEXT)), StructField(CORRUPT_COLUMN, StringType())]
)

# The fields of an envelope's resource object that the catalog jobs read.
RESOURCE_FIELDS = StructType(
    _strings(
        "id",
        "name",
        "description",
        "attribution",
        "attribution_link",
        "type",
        "lens_view_type",
        "lens_display_type",
        "blob_mime_type",
        "updatedAt",
        "createdAt",
        "metadata_updated_at",
        "data_updated_at",
        "publication_date",
        "page_views",
    )
    + [
        StructField("columns_name", ArrayType(StringType())),
        StructField("columns_field_name", ArrayType(StringType())),
        StructField("columns_datatype", ArrayType(StringType())),
        StructField("columns_description", ArrayType(StringType())),
    ]
)

CLASSIFICATION_FIELDS = StructType(
    [
        StructField("categories", ArrayType(StringType())),
        StructField("domain_tags", ArrayType(StringType())),
    ]
)

METADATA_FIELDS = StructType(_strings("domain"))

PAGE_VIEWS_FIELDS = StructType(
    _strings("page_views_last_week", "page_views_last_month", "page_views_total")
)

# Narrow one-pass schema for flattening whole files straight to a timeline.
TIMELINE_PAGE = StructType(
    [
        StructField(
            "results",
            ArrayType(
                StructType(
                    [
                        StructField(
                            "resource",
                            StructType(
                                _strings(
                                    "id",
                                    "name",
                                    "updatedAt",
                                    "createdAt",
                                    "metadata_updated_at",
                                    "data_updated_at",
                                )
                            ),
                        ),
                        StructField("metadata", METADATA_FIELDS),
                        StructField("permalink", StringType()),
                    ]
                )
            ),
        ),
        StructField(CORRUPT_COLUMN, StringType()),
    ]
)


def parse_document(text, schema: StructType):
    """(document, valid) of text that must hold exactly one JSON value, read by ``schema``.

    The parser stops at the end of the first value, so the text is parsed as an
    element of an array that a mark follows.  Text that goes on after its value,
    or closes the array by itself, leaves the mark elsewhere.
    """
    from pyspark.sql import functions as F

    inner = StructType([f for f in schema.fields if f.name != CORRUPT_COLUMN] + [StructField(MARK, StringType())])
    around = StructType([StructField(MARK, ArrayType(inner)), StructField(CORRUPT_COLUMN, StringType())])
    parsed = F.from_json(F.concat(F.lit(f'{{"{MARK}":['), text, F.lit(f',{{"{MARK}":"{MARK}"}}]}}')), around, STRICT_JSON)
    pair = parsed[MARK]
    followed = (F.size(pair) == 2) & (F.get(pair, F.lit(1))[MARK] == MARK)
    return F.get(pair, F.lit(0)), F.coalesce(parsed[CORRUPT_COLUMN].isNull() & followed, F.lit(False))


def is_one_value(text):
    """Whether text holds exactly one JSON value of any kind."""
    from pyspark.sql import functions as F

    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{MARK}"]')))
    second, third = F.try_variant_get(pair, "$[1]", "string"), F.try_variant_get(pair, "$[2]", "variant")
    return F.coalesce((second == MARK) & third.isNull(), F.lit(False))


# What to_json writes for a number in double precision, and the runs of a text without strings.
DOUBLES = r"[0-9]\.0(?![0-9])|[0-9]E-?[0-9]"
NUMBERS_AND_REST = r"[0-9.]+(?:E-?[0-9]+)?|[^0-9.]+"


def _plain_number(token):
    """A number as written for double precision in plain decimal digits, without trailing zeros."""
    from pyspark.sql import functions as F

    mantissa = F.substring_index(token, "E", 1)
    exponent = F.when(F.contains(token, F.lit("E")), F.substring_index(token, "E", -1).cast("int")).otherwise(F.lit(0))
    whole = F.substring_index(mantissa, ".", 1)
    digits = F.regexp_replace(F.replace(mantissa, F.lit(".")), "0+$", "")
    # Where the decimal point stands among the digits.
    point = F.length(whole) + exponent
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    large = F.rpad(digits, F.greatest(point, F.length(digits)), "0")
    behind = F.substr(large, point + 1)
    plain = F.when(point <= 0, small).otherwise(
        F.concat(F.substr(large, F.lit(1), point), F.when(behind == "", "").otherwise(F.concat(F.lit("."), behind)))
    )
    return F.when(digits.rlike("^0*$"), "0").otherwise(F.regexp_replace(plain, r"^0+(?=[0-9])", ""))


def canonical_json(text):
    """One text for all spellings of a JSON value: keys in order, numbers in plain digits, no blanks.

    Texts of equal values are equal, and only those: array elements keep their
    order, strings their case.  Text that is no JSON stays as it is; JSON null gives NULL.
    """
    from pyspark.sql import functions as F

    return _canonical_text(F.coalesce(F.to_json(F.try_parse_json(text)), text))


def _canonical_text(written):
    from pyspark.sql import functions as F

    # With escapes as control characters, which never stand in JSON, quotes only begin and end strings.
    hidden = F.replace(F.replace(written, F.lit("\\\\"), F.lit("\x01")), F.lit('\\"'), F.lit("\x02"))

    def outside(run):
        tokens = F.regexp_extract_all(run, F.lit(NUMBERS_AND_REST), F.lit(0))
        plain = F.transform(tokens, lambda t: F.when(t.rlike(r"^[0-9].*(\.0$|E)"), _plain_number(t)).otherwise(t))
        return F.regexp_replace(F.array_join(plain, ""), r"-0(?![0-9.])", "0")

    runs = F.transform(F.split(hidden, '"', -1), lambda run, i: F.when(i % 2 == 0, outside(run)).otherwise(run))
    rebuilt = F.replace(F.replace(F.array_join(runs, '"'), F.lit("\x02"), F.lit('\\"')), F.lit("\x01"), F.lit("\\\\"))
    return F.nullif(F.when(written.rlike(DOUBLES), rebuilt).otherwise(written), F.lit("null"))


def canonical_fields(text):
    """The top-level keys of a JSON object with their values in canonical form, as a map; NULL for anything else."""
    from pyspark.sql import functions as F

    return F.transform_values(F.from_json(text, "map<string,variant>", LENIENT_JSON), lambda _, v: _canonical_text(F.to_json(v)))


def compute_once(df, keep: list, **named):
    """Project ``keep`` plus expressions that must be evaluated exactly once per row.

    The expressions are produced by a generator (``inline`` over a one-element
    array), so the optimizer cannot copy them into filters pushed below it;
    a JSON document parsed here is parsed one time, however many later
    filters and projections read its fields.
    """
    from pyspark.sql import functions as F

    return df.select(*keep, F.inline(F.array(F.struct(*[e.alias(n) for n, e in named.items()]))))
