"""Nested data: flattening structs, splitting arrays into child tables,
inferring record schemas and reconciling changing field types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Separator of path parts in flattened column and child table names.
SEP = "__"

# Type names reported for inferred JSON fields.
WHOLE_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def stamp_load(df: DataFrame, load_id: str) -> DataFrame:
    """Every row unchanged, plus ``_load_id`` naming the load that wrote it."""
    return df.withColumn("_load_id", F.lit(load_id))


def flatten_structs(df: DataFrame, sep: str = SEP) -> DataFrame:
    """Struct fields become columns named by their path joined with ``sep``.

    Arrays are left to ``split_children`` and dropped here; scalar top-level
    columns pass through unchanged. One ``select`` built from the schema.
    """
    cols: list[Column] = []

    def walk(prefix: list[str], dtype: T.DataType, ref: Column) -> None:
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(prefix + [f.name], f.dataType, ref[f.name])
        elif isinstance(dtype, (T.ArrayType, T.MapType)):
            return
        else:
            cols.append(ref.alias(sep.join(prefix)))

    for f in df.schema.fields:
        walk([f.name], f.dataType, F.col(f"`{f.name}`"))
    return df.select(*cols)


def split_children(
    df: DataFrame,
    name: str,
    key: str = "id",
    sep: str = SEP,
    scalar_arrays: bool = True,
) -> dict[str, DataFrame]:
    """Each array (also inside structs and array elements) becomes a child table.

    A child row carries ``_root_id`` (the root's key) and ``_path``, the
    array positions from the root down joined by '.', then the element's
    fields flattened (a scalar element becomes ``value``). Null and empty
    arrays give no rows. Tables are named ``<name>__<path parts>``.
    """
    out: dict[str, DataFrame] = {}

    def arrays_in(dtype: T.StructType, prefix: list[str]) -> list[tuple[list[str], T.ArrayType]]:
        found = []
        for f in dtype.fields:
            if isinstance(f.dataType, T.ArrayType):
                found.append((prefix + [f.name], f.dataType))
            elif isinstance(f.dataType, T.StructType):
                found.extend(arrays_in(f.dataType, prefix + [f.name]))
        return found

    def descend(parent: DataFrame, parent_name: str, elem_col: str | None, dtype: T.StructType) -> None:
        for path, atype in arrays_in(dtype, []):
            is_struct = isinstance(atype.elementType, T.StructType)
            if not is_struct and not scalar_arrays:
                continue
            ref = F.col(elem_col) if elem_col else None
            for part in path:
                ref = ref[part] if ref is not None else F.col(f"`{part}`")
            child_name = parent_name + sep + sep.join(path)
            exploded = parent.select(
                "_root_id", "_path", F.posexplode(ref).alias("_pos", "_elem")
            ).select(
                "_root_id",
                F.when(F.col("_path") == "", F.col("_pos").cast("string"))
                .otherwise(F.concat_ws(".", "_path", F.col("_pos").cast("string")))
                .alias("_path"),
                "_elem",
            )
            if is_struct:
                flat = flatten_structs(exploded.select(F.col("_elem.*")), sep)
                cols = [F.col("_root_id"), F.col("_path")]
                for c in flat.columns:
                    ref2 = F.col("_elem")
                    for part in c.split(sep):
                        ref2 = ref2[part]
                    cols.append(ref2.alias(c))
                out[child_name] = exploded.select(*cols)
                descend(exploded, child_name, "_elem", atype.elementType)
            else:
                out[child_name] = exploded.select("_root_id", "_path", F.col("_elem").alias("value"))

    root = df.select(F.col(key).alias("_root_id"), F.lit("").alias("_path"), *[F.col(f"`{c}`") for c in df.columns])
    descend(root, name, None, df.schema)
    return out


def variant_type_name(type_str: Column) -> Column:
    """Reported type of a JSON value from its variant schema string."""
    return (
        F.when(type_str.isin(*WHOLE_VARIANT_TYPES), F.lit("bigint"))
        .when(type_str.rlike(r"^DECIMAL\(\d+,0\)$"), F.lit("bigint"))
        .when(type_str.startswith("DECIMAL") | type_str.isin("DOUBLE", "FLOAT"), F.lit("double"))
        .when(type_str == "STRING", F.lit("string"))
        .when(type_str == "BOOLEAN", F.lit("boolean"))
        .when(type_str.startswith("OBJECT"), F.lit("struct"))
        .when(type_str.startswith("ARRAY"), F.lit("array"))
        .when(type_str == "VOID", F.lit(None).cast("string"))
        .otherwise(F.lit("string"))
    )


def infer_schema(spark: SparkSession, records: DataFrame, variant_col: str = "v") -> DataFrame:
    """Top-level fields of JSON records with one type each and nullability.

    ``records`` holds one parsed record (variant) per row. Each record's
    fields are exploded next to it, typed, and reduced per field name: a
    field seen with two types is ``string``; it is ``nullable`` when some
    record lacks it or holds null.
    """
    rid = records.select(F.col(variant_col).alias("_v")).withColumn("_one", F.lit(1))
    fields = rid.lateralJoin(spark.tvf.variant_explode(F.col("_v").outer()))
    typed = fields.select(
        F.col("key").alias("field"),
        variant_type_name(F.schema_of_variant("value")).alias("t"),
    )
    per_field = typed.groupBy("field").agg(
        F.collect_set("t").alias("types"),
        F.count("t").alias("filled"),
    )
    total = rid.agg(F.count(F.lit(1)).alias("_records"))
    # Both sides are one row per field and one row; a join on a constant is
    # avoided by aggregating the total into each field's row through a union.
    marked = per_field.select(
        "field", "types", "filled", F.lit(None).cast("bigint").alias("_records")
    ).unionByName(
        total.select(
            F.lit(None).cast("string").alias("field"),
            F.lit(None).cast("array<string>").alias("types"),
            F.lit(None).cast("bigint").alias("filled"),
            "_records",
        )
    )
    w = Window.partitionBy(F.lit(1))
    with_total = marked.withColumn("_records", F.max("_records").over(w)).where(F.col("field").isNotNull())
    return with_total.select(
        "field",
        F.when(F.size("types") == 1, F.col("types")[0]).otherwise(F.lit("string")).alias("type"),
        (F.col("filled") < F.col("_records")).alias("nullable"),
    )


def whole_or_text(v: Column, path: str, name: str) -> list[Column]:
    """A JSON field as ``bigint`` when it holds a whole number, else as ``<name>__text``.

    Casting first would silently turn text into null (or 1.5 into 1); the
    value's type is checked before the cast, so nothing is lost.
    """
    val = F.variant_get(v, path, "variant")
    t = F.schema_of_variant(val)
    whole = t.isin(*WHOLE_VARIANT_TYPES) | t.rlike(r"^DECIMAL\(\d+,0\)$")
    present = val.isNotNull() & (t != F.lit("VOID"))
    return [
        F.when(whole, F.try_variant_get(v, path, "bigint")).alias(name),
        F.when(present & ~whole, F.variant_get(v, path, "string")).alias(f"{name}{SEP}text"),
    ]


def fit_columns(batch: DataFrame, stored: T.StructType) -> DataFrame:
    """``batch`` with every column that ``stored`` has too in the stored type.

    Values that the stored type holds without change are kept; the rest go to
    ``<column>__text`` as text. Columns new to ``stored`` stay as they are.
    """
    stored_types = {f.name: f.dataType for f in stored.fields}
    nested = (T.StructType, T.ArrayType, T.MapType, T.VariantType)
    cols: dict[str, Column] = {}
    texts: dict[str, Column] = {}
    for f in batch.schema.fields:
        c, want = F.col(f"`{f.name}`"), stored_types.get(f.name, f.dataType)
        cols[f.name] = c
        if want == f.dataType:
            continue
        if isinstance(want, nested) or isinstance(f.dataType, nested):
            cols[f.name] = F.lit(None).cast(want)
            plain = not isinstance(f.dataType, nested) or isinstance(f.dataType, T.VariantType)
            texts[f"{f.name}{SEP}text"] = c.cast("string") if plain else F.to_json(c)
        else:
            cast = c.try_cast(want)
            same = cast.try_cast(f.dataType).eqNullSafe(c)
            cols[f.name] = F.when(same, cast)
            texts[f"{f.name}{SEP}text"] = F.when(~same, c.cast("string"))
    for name, text in texts.items():
        cols[name] = F.coalesce(text, cols[name]) if name in cols else text
    return batch.select(*[c.alias(name) for name, c in cols.items()])


def evolve_schema(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Union of stored rows and a batch whose columns may differ.

    New columns become nullable columns (null on older rows); missing ones are
    null in the batch. Columns of another type are fitted by ``fit_columns``.
    """
    return stored.unionByName(fit_columns(batch, stored.schema), allowMissingColumns=True)


# ---------------------------------------------------------------- records of any shape


def _json_path(path: tuple[str, ...]) -> str:
    return "$" + "".join(f'["{part}"]' for part in path)


def _shape(text: str | None) -> T.DataType:
    """A Spark type from the text of a variant schema; no value at all is ``void``."""
    return T.DataType.fromDDL(text.replace("OBJECT<", "STRUCT<")) if text else T.NullType()


def split_records(records: DataFrame, name: str, shape: str | None, value: str = "v") -> dict[str, DataFrame]:
    """Flat root and child tables of JSON records whose fields may change type at any depth.

    ``value`` holds one parsed record per row, ``shape`` is the merged schema of all
    (``schema_of_variant_agg``). The other columns go along into every table; child
    tables add ``_path``, the array positions from the root down joined by '.'.

    A field of an object becomes a column, an array a child table with one row per
    element, a plain element the column ``value``. A field that holds several kinds of
    value becomes all of these: objects give columns, arrays rows, and plain values of
    mixed types a number and a ``__text`` column. So the result does not depend on
    which records are loaded together. A field that never had a value gives no column.
    """
    tables: dict[str, DataFrame] = {}

    def add_table(frame: DataFrame, table: str, shape: T.DataType) -> None:
        columns: dict[str, Column] = {}
        arrays: list[tuple[tuple[str, ...], T.DataType]] = []

        def add(path: tuple[str, ...], dtype: T.DataType) -> None:
            column, at = SEP.join(path) or "value", _json_path(path)
            if isinstance(dtype, T.StructType):
                for field in dtype.fields:
                    add((*path, field.name), field.dataType)
            elif isinstance(dtype, T.ArrayType):
                arrays.append((path, dtype.elementType))
            elif isinstance(dtype, T.VariantType):
                each = F.variant_get(value, at, "variant")
                kind = F.schema_of_variant(each)
                nested = {k: kind.startswith(k) for k in ("OBJECT", "ARRAY")}
                found = frame.agg(*[F.schema_of_variant_agg(F.when(test, each)).alias(k) for k, test in nested.items()],
                                  F.count_if(~(nested["OBJECT"] | nested["ARRAY"]) & (kind != "VOID")).alias("plain")).first()
                for k in nested:
                    if (found[k] or "").startswith(k):
                        add(path, _shape(found[k]))
                if found["plain"]:
                    plain = F.when(~(nested["OBJECT"] | nested["ARRAY"]), each)
                    for c, typed in zip((column, f"{column}{SEP}text"), whole_or_text(plain, "$", column)):
                        columns[c] = typed
            elif isinstance(dtype, T.DecimalType) and dtype.scale == 0 and dtype.precision > 18:
                columns[column] = F.try_variant_get(value, at, "string")
            elif not isinstance(dtype, T.NullType):
                whole = isinstance(dtype, T.IntegralType) or (isinstance(dtype, T.DecimalType) and dtype.scale == 0)
                kind = "bigint" if whole else "double" if isinstance(dtype, T.NumericType) else dtype.simpleString()
                columns[column] = F.try_variant_get(value, at, kind)

        add((), shape)
        along = [c for c in frame.columns if c != value]
        tables[table] = frame.select(*along, *[c.alias(n) for n, c in columns.items() if n not in along])
        for path, element in arrays:
            items = F.posexplode(F.try_variant_get(value, _json_path(path), "array<variant>")).alias("_pos", "_element")
            place = F.concat_ws(".", "_path", "_pos") if "_path" in along else F.col("_pos").cast("string")
            child = frame.select(*along, items).select(
                *[c for c in along if c != "_path"], place.alias("_path"), F.col("_element").alias(value))
            add_table(child, table + SEP + (SEP.join(path) or "value"), element)

    add_table(records, name, _shape(shape))
    return tables
