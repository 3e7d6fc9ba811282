"""Cleaning rules of the staging layer.

Each rule is written as the SQL ``DELETE ... WHERE p`` it stands for: a row
is removed only when ``p`` is true, so unknown (NULL) tests keep the row.
Nothing is trimmed, deduplicated or filled in, and case matters.

Order lines are judged against the *cleaned* parents of their own drop
(``scope``).  All three order rules and the later promotion check are
answered by one left join per parent table (``order_refs``), so the order
table is joined four times in total however many rules use the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import drop_where
from forecourt.operators.joins import attach_scope_flag, lookup, lookup_named, scopes_present
from forecourt.sources.tables import Drop

RENTAL_STATUSES = ["rented", "reserved"]

# Registry numbers accepted on promotion: ASCII digits only.  \A and \z
# anchor the whole text (Java's $ would also match before a final newline).
DIGITS_ONLY = r"\A[0-9]+\z"


def clean_customers(customers: DataFrame) -> DataFrame:
    """Drop customers that lack a first or last name (empty text stays)."""
    return customers.filter(F.col("first_name").isNotNull() & F.col("last_name").isNotNull())


def clean_fuel(fuel: DataFrame) -> DataFrame:
    """Drop fuel transactions without a type, an amount or a price."""
    return fuel.filter(F.col("fuel_type").isNotNull() & F.col("amount").isNotNull()
                       & F.col("fuel_price").isNotNull())


def clean_trailer_status(trailers: DataFrame) -> DataFrame:
    """Drop trailers with no status; odd spellings stay."""
    return trailers.filter(F.col("trailer_status").isNotNull())


def clean_trailer_period(trailers: DataFrame) -> DataFrame:
    """Drop rented or reserved trailers whose period is missing or reversed.

    Only the exact texts 'rented' and 'reserved' are checked; equal start
    and end dates are valid.
    """
    start, end = F.col("start_date"), F.col("end_date")
    bad = F.col("trailer_status").isin(RENTAL_STATUSES) & (start.isNull() | end.isNull()
                                                           | (end < start))
    return drop_where(trailers, bad)


def clean_trailers(trailers: DataFrame) -> DataFrame:
    """Both trailer rules, status first."""
    return clean_trailer_period(clean_trailer_status(trailers))


def clean_products(products: DataFrame) -> DataFrame:
    """Drop products with negative stock or a price that is not positive."""
    return drop_where(products, (F.col("quantity") < 0) | (F.col("price") <= 0))


def clean_parents(drop: Drop) -> Drop:
    """The four parent tables cleaned; orders left as they are."""
    return drop.with_tables(customers=clean_customers(drop.customers),
                            fuel=clean_fuel(drop.fuel),
                            trailers=clean_trailers(drop.trailers),
                            products=clean_products(drop.products))


def registry_is_promotable(registry: Column) -> Column:
    """A registry number survives promotion when absent or all ASCII digits."""
    return registry.isNull() | registry.rlike(DIGITS_ONLY)


def order_refs(orders: DataFrame, parents: Drop, with_scope_flags: bool = False,
               customer_columns: tuple[str, ...] = ("first_name", "last_name"),
               fuel_columns: tuple[str, ...] = ("fuel_type", "amount", "fuel_price"),
               trailer_columns: tuple[str, ...] = (),
               product_columns: tuple[str, ...] = ("product_type", "price"),
               keyed: bool = False, read_once: bool = False) -> DataFrame:
    """Order lines with membership flags and attributes of their parents.

    ``parents`` must hold the *cleaned* parent tables.  Added columns:
    ``c_in``, ``f_in``, ``t_in``, ``p_in`` (id found among the cleaned
    parents of the same scope), ``t_promoted`` (found and its registry
    number promotable) and the requested parent attributes.  With
    ``with_scope_flags`` also ``c_any``/``f_any``: whether the scope has
    any cleaned customer / fuel row, which three-valued ``NOT IN`` needs.
    With ``keyed`` the parents carry surrogate keys that are passed on.
    With ``read_once`` lines without a trailer are shuffled too, and ``orders``
    is read once instead of twice.
    """
    scope = parents.scope
    salt = [scope, "order_id"]
    cust_cols = list(customer_columns) + (["customer_key"] if keyed else [])
    fuel_cols = list(fuel_columns) + (["fuel_key"] if keyed else [])
    prod_cols = list(product_columns) + (["product_key"] if keyed else [])
    trl_cols = list(trailer_columns) + (["trailer_key"] if keyed else [])

    trailers = parents.trailers.withColumn(
        "_t_promotable", registry_is_promotable(F.col("registry_number")))
    asked = trl_cols + ["_t_promotable"]
    out = lookup(orders, trailers, scope, "trailer_id", "trailer_id", asked, "t_in", "trailer", salt) if read_once \
        else lookup_named(orders, trailers, scope, "trailer_id", asked, "t_in", "trailer", salt)
    out = out.withColumn("t_promoted", F.col("t_in") & F.coalesce(F.col("_t_promotable"),
                                                                  F.lit(False))) \
        .drop("_t_promotable")
    out = lookup(out, parents.customers, scope, "customer_id", "customer_id", cust_cols,
                 "c_in", "customer", salt)
    out = lookup(out, parents.fuel, scope, "fuel_id", "fuel_id", fuel_cols, "f_in", "fuel", salt)
    # The product catalogue has a fixed size per month, so it is broadcast; folders can be any number.
    out = lookup(out, parents.products, scope, "product_id", "product_id", prod_cols, "p_in",
                 "product", salt, broadcast_parent=scope == "drop_month")
    if with_scope_flags:
        out = attach_scope_flag(out, scopes_present(parents.customers, scope, "c_any"), scope,
                                "c_any")
        out = attach_scope_flag(out, scopes_present(parents.fuel, scope, "f_any"), scope, "f_any")
    return out


# Failing checks, as Column predicates over the output of ``order_refs``.
def fails_customer_ref() -> Column:
    """NOT IN with three-valued logic: an empty parent set removes every line."""
    return ~F.col("c_any") | (F.col("customer_id").isNotNull() & ~F.col("c_in"))


def fails_fuel_ref() -> Column:
    return ~F.col("f_any") | (F.col("fuel_id").isNotNull() & ~F.col("f_in"))


def fails_trailer_ref() -> Column:
    return F.col("trailer_id").isNotNull() & ~F.col("t_in")


def fails_product_ref() -> Column:
    return F.col("product_id").isNotNull() & ~F.col("p_in")


def fails_promotion() -> Column:
    """Promotion needs customer and fuel present, trailer and product absent or present."""
    return ~(F.col("c_in") & F.col("f_in")
             & (F.col("trailer_id").isNull() | F.col("t_promoted"))
             & (F.col("product_id").isNull() | F.col("p_in")))


def passes_cleaning() -> Column:
    return ~(fails_customer_ref() | fails_fuel_ref() | fails_trailer_ref() | fails_product_ref())


ORDER_COLUMNS = ["order_id", "order_status", "order_date", "customer_id", "trailer_id",
                 "product_id", "fuel_id"]


def judged_lines(drop: Drop) -> DataFrame:
    """Order lines with what all cleaning rules ask of them, and no parent attributes."""
    return order_refs(drop.orders, clean_parents(drop), with_scope_flags=True,
                      customer_columns=(), fuel_columns=(), product_columns=())


def clean_orders_required_refs(drop: Drop) -> DataFrame:
    """Orders whose customer and fuel pass three-valued NOT IN against cleaned parents."""
    scope, salt = drop.scope, [drop.scope, "order_id"]
    customers, fuel = clean_customers(drop.customers), clean_fuel(drop.fuel)
    refs = lookup(drop.orders, customers, scope, "customer_id", "customer_id", [], "c_in",
                  "customer", salt)
    refs = lookup(refs, fuel, scope, "fuel_id", "fuel_id", [], "f_in", "fuel", salt)
    refs = attach_scope_flag(refs, scopes_present(customers, scope, "c_any"), scope, "c_any")
    refs = attach_scope_flag(refs, scopes_present(fuel, scope, "f_any"), scope, "f_any")
    return refs.filter(~(fails_customer_ref() | fails_fuel_ref())).select(*ORDER_COLUMNS, scope)


def clean_orders_trailer_ref(drop: Drop) -> DataFrame:
    """Orders whose trailer is NULL or among the cleaned trailers of the drop."""
    refs = lookup(drop.orders, clean_trailers(drop.trailers), drop.scope, "trailer_id",
                  "trailer_id", [], "t_in", "trailer", [drop.scope, "order_id"])
    return refs.filter(~fails_trailer_ref()).select(*ORDER_COLUMNS, drop.scope)


def clean_orders_product_ref(drop: Drop) -> DataFrame:
    """Orders whose product is NULL or among the cleaned products of the drop."""
    refs = lookup(drop.orders, clean_products(drop.products), drop.scope, "product_id",
                  "product_id", [], "p_in", "product", [drop.scope, "order_id"],
                  broadcast_parent=True)
    return refs.filter(~fails_product_ref()).select(*ORDER_COLUMNS, drop.scope)


def clean_and_validate(drop: Drop, lines: DataFrame | None = None) -> Drop:
    """All eight rules: cleaned parents, and the order lines that pass all three order rules.

    ``lines`` are the order lines with their references, if already looked up.
    """
    refs = judged_lines(drop) if lines is None else lines
    orders = refs.filter(passes_cleaning()).select(*ORDER_COLUMNS, drop.scope)
    return clean_parents(drop).with_tables(orders=orders)


def removed_counts(drop: Drop, lines: DataFrame | None = None) -> DataFrame:
    """Rows removed per scope, table and rule by ``clean_and_validate``.

    Rules are counted in the order they apply, so each removed row is
    counted once, against the first rule that removed it.
    """
    scope = drop.scope
    c = drop.customers.groupBy(scope).agg(
        F.sum(F.when(F.col("first_name").isNull() | F.col("last_name").isNull(), 1)
              .otherwise(0)).alias("clean_customers"))
    f = drop.fuel.groupBy(scope).agg(
        F.sum(F.when(F.col("fuel_type").isNull() | F.col("amount").isNull()
                     | F.col("fuel_price").isNull(), 1).otherwise(0)).alias("clean_fuel"))
    st = clean_trailer_status(drop.trailers)
    t = drop.trailers.groupBy(scope).agg(
        F.sum(F.when(F.col("trailer_status").isNull(), 1).otherwise(0))
        .alias("clean_trailer_status"))
    tp = st.groupBy(scope).agg(F.count(F.lit(1)).alias("_n"))
    tp2 = clean_trailer_period(st).groupBy(scope).agg(F.count(F.lit(1)).alias("_k"))
    tper = tp.join(tp2, scope, "left").select(
        scope, (F.col("_n") - F.coalesce(F.col("_k"), F.lit(0))).alias("clean_trailer_period"))
    p = drop.products.groupBy(scope).agg(F.count(F.lit(1)).alias("_n")).join(
        clean_products(drop.products).groupBy(scope).agg(F.count(F.lit(1)).alias("_k")),
        scope, "left").select(scope, (F.col("_n") - F.coalesce(F.col("_k"), F.lit(0)))
                              .alias("clean_products"))
    refs = judged_lines(drop) if lines is None else lines
    req = fails_customer_ref() | fails_fuel_ref()
    o = refs.groupBy(scope).agg(
        F.sum(F.when(req, 1).otherwise(0)).alias("clean_orders_required_refs"),
        F.sum(F.when(~req & fails_trailer_ref(), 1).otherwise(0)).alias("clean_orders_trailer_ref"),
        F.sum(F.when(~req & ~fails_trailer_ref() & fails_product_ref(), 1).otherwise(0))
        .alias("clean_orders_product_ref"))
    rows = []
    for df, table, rule in [(c, "customers", "clean_customers"), (f, "fuel", "clean_fuel"),
                            (t, "trailers", "clean_trailer_status"),
                            (tper, "trailers", "clean_trailer_period"),
                            (p, "products", "clean_products"),
                            (o, "orders", "clean_orders_required_refs"),
                            (o, "orders", "clean_orders_trailer_ref"),
                            (o, "orders", "clean_orders_product_ref")]:
        rows.append(df.select(F.col(scope), F.lit(table).alias("table_name"),
                              F.lit(rule).alias("rule"),
                              F.col(rule).cast("bigint").alias("removed")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# --- DuckDB SQL stating the same results (used by the tests) ----------------
# Rules are written as the DELETE predicates they stand for: a row goes when
# the predicate IS TRUE.  Order rules use correlated NOT IN, so three-valued
# logic applies exactly as written.

CLEAN_CUSTOMERS_SQL = """
SELECT * FROM raw_customers WHERE first_name IS NOT NULL AND last_name IS NOT NULL
"""

CLEAN_FUEL_SQL = """
SELECT * FROM raw_fuel
WHERE fuel_type IS NOT NULL AND amount IS NOT NULL AND fuel_price IS NOT NULL
"""

CLEAN_TRAILER_STATUS_SQL = """
SELECT * FROM raw_trailers WHERE trailer_status IS NOT NULL
"""

CLEAN_TRAILER_PERIOD_SQL = """
SELECT * FROM raw_trailers
WHERE (trailer_status IN ('rented', 'reserved')
       AND (start_date IS NULL OR end_date IS NULL OR end_date < start_date)) IS NOT TRUE
"""

CLEAN_PRODUCTS_SQL = """
SELECT * FROM raw_products WHERE (quantity < 0 OR price <= 0) IS NOT TRUE
"""

CLEANED_PARENTS_CTE = f"""
cc AS ({CLEAN_CUSTOMERS_SQL}),
cf AS ({CLEAN_FUEL_SQL}),
ct AS (SELECT * FROM raw_trailers
       WHERE trailer_status IS NOT NULL
         AND (trailer_status IN ('rented', 'reserved')
              AND (start_date IS NULL OR end_date IS NULL OR end_date < start_date)) IS NOT TRUE),
cp AS ({CLEAN_PRODUCTS_SQL})
"""

REQUIRED_REFS_FAIL = """(
  (o.customer_id NOT IN (SELECT customer_id FROM cc WHERE cc.drop_month = o.drop_month)) IS TRUE
  OR (o.fuel_id NOT IN (SELECT fuel_id FROM cf WHERE cf.drop_month = o.drop_month)) IS TRUE)"""

TRAILER_REF_FAIL = """(o.trailer_id IS NOT NULL AND
  (o.trailer_id NOT IN (SELECT trailer_id FROM ct WHERE ct.drop_month = o.drop_month)) IS TRUE)"""

PRODUCT_REF_FAIL = """(o.product_id IS NOT NULL AND
  (o.product_id NOT IN (SELECT product_id FROM cp WHERE cp.drop_month = o.drop_month)) IS TRUE)"""

ORDER_SELECT = ("o.order_id, o.order_status, o.order_date, o.customer_id, o.trailer_id, "
                "o.product_id, o.fuel_id, o.drop_month")

CLEAN_ORDERS_REQUIRED_REFS_SQL = f"""
WITH {CLEANED_PARENTS_CTE}
SELECT {ORDER_SELECT} FROM raw_orders o WHERE NOT {REQUIRED_REFS_FAIL}
"""

CLEAN_ORDERS_TRAILER_REF_SQL = f"""
WITH {CLEANED_PARENTS_CTE}
SELECT {ORDER_SELECT} FROM raw_orders o WHERE NOT {TRAILER_REF_FAIL}
"""

CLEAN_ORDERS_PRODUCT_REF_SQL = f"""
WITH {CLEANED_PARENTS_CTE}
SELECT {ORDER_SELECT} FROM raw_orders o WHERE NOT {PRODUCT_REF_FAIL}
"""

CLEAN_AND_VALIDATE_SQL = f"""
WITH {CLEANED_PARENTS_CTE}
SELECT {ORDER_SELECT} FROM raw_orders o
WHERE NOT {REQUIRED_REFS_FAIL} AND NOT {TRAILER_REF_FAIL} AND NOT {PRODUCT_REF_FAIL}
"""
