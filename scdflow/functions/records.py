"""Decoding, validating, typing and serializing change-record payloads.

A change record is one JSON object with the fields ``nome``, ``sobrenome``
(strings), ``idade`` (a 32-bit integer), ``email`` (a string, the business key)
and ``data_cadastro`` (``yyyy-MM-dd`` text naming a real date).  Validation runs
entirely inside the JVM: payloads are parsed once into Spark's VARIANT type,
which keeps JSON types apart (an integer is not a decimal, ``"34"`` is not
``34``), so no Python UDF is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_FIELDS = ("nome", "sobrenome", "idade", "email", "data_cadastro")

# Expected JSON type of each record field, as Spark's variant schema names it.
FIELD_TYPES = {
    "nome": "STRING",
    "sobrenome": "STRING",
    "idade": "BIGINT",
    "email": "STRING",
    "data_cadastro": "STRING",
}

# Reasons a message is not a valid change record, in the order they are tested.
REASONS = (
    "null_payload",
    "not_utf8",
    "not_json",
    "not_object",
    "bad_email",
    "bad_date",
    "bad_type",
)

STRICT_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(raw: Column | str) -> Column:
    """Bytes as text when they are valid UTF-8, else null; null stays null."""
    text = _col(raw).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def parse_json_text(text: Column | str) -> Column:
    """Text parsed to a VARIANT, or null when it is not exactly one JSON value.

    ``try_parse_json`` stops after the first complete value and ignores the rest.
    The text is therefore parsed as the first element of an array that ends in a
    number derived from the text: only one complete value before it leaves that
    number as the second of two elements.
    """
    text = _col(text)
    marker = F.xxhash64(text)
    framed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), marker.cast("string"), F.lit("]")))
    whole = F.try_variant_get(framed, "$[1]", "bigint") == marker
    single = F.try_variant_get(framed, "$[2]", "variant").isNull()
    return F.when(whole & single, F.try_variant_get(framed, "$[0]", "variant"))


def json_type(v: Column) -> Column:
    """Spark's name for the JSON type of a variant: STRING, BIGINT, VOID, OBJECT<...>."""
    return F.schema_of_variant(v)


def strict_date(text: Column) -> Column:
    """The date named by ``yyyy-MM-dd`` text with 4, 2 and 2 digits, else null."""
    return F.when(text.rlike(STRICT_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def _evaluate_once(df: DataFrame) -> DataFrame:
    """Materialize the parsed columns once per row.

    A filter on a column derived from the parse would otherwise be pushed below
    the projection with the parse inlined into it, parsing every payload twice.
    Spark does not push predicates on generated columns through a generator,
    so the columns pass through a one-element ``inline``.
    """
    names = df.columns
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in names]))))


def classify_payloads(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``reason`` (null for a valid record) and the typed record fields.

    Adds ``nome``, ``sobrenome``, ``idade``, ``email`` and ``data_cadastro``
    (DATE) taken from the payload; they are only meaningful where ``reason`` is
    null.  Text is kept exactly as decoded: JSON escapes are resolved, nothing is
    trimmed, case-folded or normalized.
    """
    text = df.withColumn("_text", decode_utf8(value))
    parsed = _evaluate_once(text.withColumn("_json", parse_json_text("_text")))
    reason = F.when(F.col(value).isNull(), "null_payload").when(F.col("_text").isNull(), "not_utf8").when(F.col("_json").isNull(), "not_json")
    return classify_values(parsed, reason).drop("_text", "_json")


def classify_values(df: DataFrame, unreadable: Column) -> DataFrame:
    """Like :func:`classify_payloads` for rows whose JSON value is already parsed, in ``_json``.

    ``unreadable`` is the reason why there is no value, else null.
    """
    staged = df
    fields = {f"_f_{n}": F.try_variant_get("_json", f"$.{n}", "variant") for n in RECORD_FIELDS}
    staged = staged.withColumns(fields)
    staged = staged.withColumns(
        {f"_t_{n}": json_type(F.col(f"_f_{n}")) for n in RECORD_FIELDS}
        | {"_obj": json_type(F.col("_json")).startswith("OBJECT")}
    )
    staged = _evaluate_once(staged)

    def optional(name: str) -> Column:
        t = F.col(f"_t_{name}")
        return t.isNull() | (t == "VOID") | (t == FIELD_TYPES[name])

    idade_long = F.try_variant_get(F.col("_f_idade"), "$", "bigint")
    idade_ok = optional("idade") & (
        (F.col("_t_idade") != "BIGINT") | idade_long.between(INT32_MIN, INT32_MAX)
    )
    date_text = F.try_variant_get(F.col("_f_data_cadastro"), "$", "string")
    parsed_date = strict_date(date_text)

    reason = (
        F.when(unreadable.isNotNull(), unreadable)
        .when(~F.coalesce(F.col("_obj"), F.lit(False)), "not_object")
        .when(F.coalesce(F.col("_t_email") != "STRING", F.lit(True)), "bad_email")
        .when(
            F.coalesce(F.col("_t_data_cadastro") != "STRING", F.lit(True)) | parsed_date.isNull(),
            "bad_date",
        )
        .when(~(optional("nome") & optional("sobrenome") & idade_ok), "bad_type")
    )
    typed = {
        "nome": F.try_variant_get(F.col("_f_nome"), "$", "string"),
        "sobrenome": F.try_variant_get(F.col("_f_sobrenome"), "$", "string"),
        "idade": F.when(idade_ok, idade_long.cast("int")),
        "email": F.try_variant_get(F.col("_f_email"), "$", "string"),
        "data_cadastro": parsed_date,
    }
    out = staged.withColumns(typed | {"reason": reason})
    helpers = ["_obj"] + [f"_f_{n}" for n in RECORD_FIELDS] + [
        f"_t_{n}" for n in RECORD_FIELDS
    ]
    return out.drop(*helpers)


def fail_on_invalid(df: DataFrame, reason: str = "reason") -> DataFrame:
    """Keep valid rows, raising an error for the first invalid one met.

    The check is part of the plan, so the job fails on the executor that meets
    the bad message instead of collecting anything to the driver.
    """
    message = F.concat(
        F.lit("invalid change record ("),
        F.col(reason),
        F.lit(") at "),
        F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"), F.col("msg_offset").cast("string")),
    )
    guard = F.when(F.col(reason).isNull(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    return df.where(guard)


def serialize_record(
    nome: Column | str = "nome",
    sobrenome: Column | str = "sobrenome",
    idade: Column | str = "idade",
    email: Column | str = "email",
    data_cadastro: Column | str = "data_cadastro",
) -> Column:
    """One change record as JSON text; null attributes are written as JSON null."""
    dc = _col(data_cadastro)
    record = F.struct(
        _col(nome).alias("nome"),
        _col(sobrenome).alias("sobrenome"),
        _col(idade).alias("idade"),
        _col(email).alias("email"),
        F.date_format(dc, "yyyy-MM-dd").alias("data_cadastro"),
    )
    return F.to_json(record, {"ignoreNullFields": "false"})


def encode_utf8(text: Column | str) -> Column:
    """Text as UTF-8 bytes, the payload form of a log message."""
    return F.encode(_col(text), "UTF-8")
