"""Decoding keyed JSON payloads into typed, validated columns.

Every check is a built-in Spark expression, so decoding stays inside the JVM.
The payload is parsed once by ``from_json`` into ``VARIANT`` fields, which keep
each token's JSON type (string or number) and, but for numbers that it holds as doubles,
its exact digits; a second, cheap streaming pass (``json_object_keys``) lists the field names.

Status rules, the first that applies wins:

``tombstone``           the value is null or the JSON literal ``null``.
``malformed``           after leading white space the value is not one JSON object
                        whose fields parse (text after the object is ignored).
                        Ids parse from JSON integers, other numbers (fraction cut
                        toward zero) or strings holding an integer, within bigint.
                        Amounts parse from JSON numbers or strings holding one.
                        JSON null is allowed for every field.
``unknown_field``       a field name outside the record's fields (case-sensitive).
``amount_out_of_range`` an amount needing over 6 decimals, or of 10^22 or more.
``missing_amount``      debit or credit null or absent (transactions only).
``ok``                  everything else.

A field given twice takes its last value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas as S
from ledgerflow.functions import numbers as N

# Strict JSON: no single quotes, NaN, comments, unquoted names or leading zeros.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

# The text null as a whole JSON document (surrounding white space allowed).
_NULL_LITERAL = r"^[ \t\n\r]*null([^A-Za-z0-9_$].*)?$"
_BLANK = r"^[ \t\n\r]*$"


def _variant_schema(fields) -> str:
    return ", ".join(f"`{name}` variant" for name in fields) + ", _corrupt string"


def _kind_of(type_name: Column, is_null: Column) -> Column:
    """JSON type of a variant field: null, integer, decimal, double, string or other."""
    return (F.when(is_null | (type_name == "VOID"), F.lit("null"))
            .when(type_name == "BIGINT", F.lit("integer"))
            .when(type_name.startswith("DECIMAL"), F.lit("decimal"))
            .when(type_name.isin("DOUBLE", "FLOAT"), F.lit("double"))
            .when(type_name == "STRING", F.lit("string"))
            .otherwise(F.lit("other")))


def _exact_text(value: Column, name: str, kind: Column, text: Column) -> Column:
    """Text of a field with every digit, also where the variant holds a double.

    A double stands for a number with an exponent or of over 38 digits; its token is then
    taken from the payload.  Records that can be ok are flat and hold no quoted text but
    numbers, so the last such token before the first closing brace is the field's value.
    This is rare.  As a lambda it stays out of the code generated for all records, which the JVM
    compiles only while it is small.
    """
    pattern = rf'^[^}}]*"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'
    token = F.transform(F.array(value), lambda v: F.nullif(F.regexp_extract(v, pattern, 1), F.lit("")))[0]
    return F.when(kind == "double", F.coalesce(token, text)).otherwise(text)


def _id_value(v: Column, kind: Column, text: Column) -> Column:
    """Id-like value of a variant: integers, numbers cut toward zero, integer strings."""
    return (F.when(kind.isin("integer", "decimal"), F.try_variant_get(v, "$", "bigint"))
            .when(kind == "double", text.try_cast("decimal(38,18)").try_cast("bigint"))
            .when((kind == "string") & N.is_integer_text(text), text.try_cast("bigint")))


def _stage_fields(df: DataFrame, value: str, fields, id_fields, amount_fields) -> DataFrame:
    """Parse once, then expose each field's JSON kind and text as columns.

    Separate projections keep the parse from being repeated per reference:
    Catalyst does not merge a projection into one that would recompute an
    expensive expression several times.
    """
    parsed = df.withColumn("_p", F.from_json(F.col(value), _variant_schema(fields), JSON_OPTIONS)) \
               .withColumn("_keys", F.json_object_keys(F.col(value)))
    cols = []
    for name in fields:
        v = F.col("_p")[name]
        cols += [F.schema_of_variant(v).alias(f"_t_{name}"),
                 (v.isNull() | F.is_variant_null(v)).alias(f"_n_{name}")]
    staged = parsed.select("*", *cols)
    kinds = [_kind_of(F.col(f"_t_{n}"), F.col(f"_n_{n}")).alias(f"_k_{n}") for n in fields]
    staged = staged.select("*", *kinds)
    texts = {n: F.variant_get(F.col("_p")[n], "$", "string") for n in (*id_fields, *amount_fields)}
    for n in id_fields:  # other ids are read from the variant
        texts[n] = F.when(F.col(f"_k_{n}").isin("double", "string"), texts[n])
    staged = staged.withColumns({f"_s_{n}": _exact_text(F.col(value), n, F.col(f"_k_{n}"), text) for n, text in texts.items()})
    out = []
    for name in id_fields:
        out.append(_id_value(F.col("_p")[name], F.col(f"_k_{name}"), F.col(f"_s_{name}"))
                   .alias(f"_v_{name}"))
    for name in amount_fields:
        kind, text = F.col(f"_k_{name}"), F.col(f"_s_{name}")
        numeric = kind.isin("integer", "decimal", "double", "string") & N.is_number_text(text)
        out += [numeric.alias(f"_num_{name}")]
    staged = staged.select("*", *out)
    fits = []
    for name in amount_fields:
        fits.append(((F.col(f"_k_{name}") == "null")
                     | (F.col(f"_num_{name}") & N.amount_fits(F.col(f"_s_{name}"))))
                    .alias(f"_fit_{name}"))
    return staged.select("*", *fits)


def _status(value: Column, parses: Column, unknown: Column, out_of_range: Column,
            missing: Column | None) -> Column:
    tombstone = value.isNull() | value.rlike(_NULL_LITERAL)
    malformed = (value.rlike(_BLANK) | F.col("_p").isNull() | F.col("_p._corrupt").isNotNull()
                 | F.col("_keys").isNull() | ~parses)
    status = (F.when(tombstone, F.lit(S.TOMBSTONE))
              .when(malformed, F.lit(S.MALFORMED))
              .when(unknown, F.lit(S.UNKNOWN_FIELD))
              .when(out_of_range, F.lit(S.OUT_OF_RANGE)))
    if missing is not None:
        status = status.when(missing, F.lit(S.MISSING_AMOUNT))
    return status.otherwise(F.lit(S.OK))


def _fence(staged: DataFrame, keep: list[str], outputs: list[Column]) -> DataFrame:
    """Emit the decoded columns through a one-row generator.

    Filters on decoded columns (``status = 'ok'``) would otherwise be pushed
    down through the staged projections, substituting every intermediate
    column into the condition; the nested references then grow exponentially.
    Catalyst never pushes a predicate on generated columns below a Generate, so
    the decode stays computed once per row.
    """
    packed = F.inline(F.array(F.struct(*outputs)))
    return staged.select(*keep, packed)


def _unknown(fields) -> Column:
    return F.size(F.array_except(F.col("_keys"), F.array(*[F.lit(f) for f in fields]))) > 0


def decode_transactions_frame(df: DataFrame, value: str = "value") -> DataFrame:
    """``df`` plus typed ``id, companyId, accountId, debit, credit`` and ``status``.

    Typed fields are null unless status is ok, missing_amount or
    amount_out_of_range; an out-of-range amount is null.
    """
    ids, amounts = ("id", "companyId", "accountId"), ("debit", "credit")
    staged = _stage_fields(df, value, S.TXN_FIELDS, ids, amounts)
    parses = F.lit(True)
    for n in ids:
        parses = parses & ((F.col(f"_k_{n}") == "null") | F.col(f"_v_{n}").isNotNull())
    for n in amounts:
        parses = parses & ((F.col(f"_k_{n}") == "null") | F.col(f"_num_{n}"))
    out_of_range = ~(F.col("_fit_debit") & F.col("_fit_credit"))
    missing = F.col("_n_debit") | F.col("_n_credit")
    status = _status(F.col(value), parses, _unknown(S.TXN_FIELDS), out_of_range, missing)
    staged = staged.withColumn("status", status)
    typed = F.col("status").isin(*S.TYPED_STATUSES)
    result = [F.when(typed, F.col(f"_v_{n}")).alias(n) for n in ids]
    for n in amounts:
        keep = typed & F.col(f"_num_{n}") & F.col(f"_fit_{n}")
        result.append(F.when(keep, N.to_amount(F.col(f"_s_{n}"))).cast(S.AMOUNT).alias(n))
    return _fence(staged, df.columns, [*result, F.col("status")])


def decode_accounts_frame(df: DataFrame, value: str = "value") -> DataFrame:
    """``df`` plus typed ``ids, companyId, accountId, debit, credit`` and ``status``.

    ``ids`` must be an array whose elements parse like ids (nulls and order
    kept).  There is no missing_amount status for account totals.
    """
    ids, amounts = ("companyId", "accountId"), ("debit", "credit")
    staged = _stage_fields(df, value, S.ACCOUNT_FIELDS, ids, amounts)
    # Elements cast as ids (numbers cut toward zero, integer strings) and as
    # text; an element parses when it is JSON null or casts to a bigint, and
    # booleans (which a cast would turn into 1) are refused.
    staged = staged.withColumn("_ids_n", F.try_variant_get(F.col("_p.ids"), "$", "array<bigint>")) \
                   .withColumn("_ids_s", F.try_variant_get(F.col("_p.ids"), "$", "array<string>"))
    nulls = lambda c: F.size(c) - F.size(F.array_compact(c))
    ids_parse = (F.col("_k_ids") == "null") | (
        F.col("_ids_n").isNotNull() & (nulls(F.col("_ids_n")) == nulls(F.col("_ids_s")))
        & ~F.exists("_ids_s", lambda x: x.isin("true", "false")))
    parses = ids_parse
    for n in ids:
        parses = parses & ((F.col(f"_k_{n}") == "null") | F.col(f"_v_{n}").isNotNull())
    for n in amounts:
        parses = parses & ((F.col(f"_k_{n}") == "null") | F.col(f"_num_{n}"))
    out_of_range = ~(F.col("_fit_debit") & F.col("_fit_credit"))
    staged = staged.withColumn("status", _status(F.col(value), parses, _unknown(S.ACCOUNT_FIELDS),
                                                 out_of_range, None))
    ok = F.col("status") == S.OK
    id_list = F.when(ok & (F.col("_k_ids") != "null"), F.col("_ids_n"))
    result = [id_list.cast("array<bigint>").alias("ids")]
    result += [F.when(ok, F.col(f"_v_{n}")).alias(n) for n in ids]
    result += [F.when(ok & F.col(f"_num_{n}"), N.to_amount(F.col(f"_s_{n}"))).cast(S.TOTAL).alias(n)
               for n in amounts]
    return _fence(staged, df.columns, [*result, F.col("status")])
