"""Item-to-item cosine recommender over binary customer-product interactions.

A product is a 0/1 vector over customers, so cosine similarity is
``shared buyers / sqrt(buyers(a) * buyers(b))``. Co-occurrence is a self-join
of the distinct (customer, product) pairs on the customer, counted per
unordered product pair right after the join (map-side partial aggregation, so
pairs are combined in every task before the shuffle) and mirrored at the end.
A customer contributes at most (products they bought)^2 pairs, bounded by the
catalogue, and AQE's skew-join handling splits a heavy customer's partition.
Nothing dense is ever built: the matrix form exists only as an explicit,
small-catalogue report.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def customer_product_pairs(sold: DataFrame) -> DataFrame:
    """Distinct customer-product interactions with order and unit counts; variants roll up."""
    return (sold.groupBy("customer_id", "product_id", "product_name")
            .agg(F.count_distinct("order_id").alias("orders"), F.sum("quantity").cast("bigint").alias("units")))


def product_buyer_counts(pairs: DataFrame) -> DataFrame:
    """Distinct buyers per sold product and their share of all buying customers."""
    customers = pairs.agg(F.count_distinct("customer_id")).scalar()
    return (pairs.groupBy("product_id", "product_name").agg(F.count("*").alias("buyers"))
            .withColumn("buyer_share", F.col("buyers") / customers.cast("double")))


def item_similarity(pairs: DataFrame, anchors: DataFrame | None = None) -> DataFrame:
    """Cosine similarity for every ordered pair of distinct products sharing a buyer.

    With ``anchors`` (a frame of ``product_id``) only pairs whose first product
    is an anchor are computed; norms always come from all pairs.
    """
    p = pairs.select("customer_id", "product_id")
    norms = p.groupBy("product_id").agg(F.count("*").alias("n"))
    b = p.select("customer_id", F.col("product_id").alias("other_id"))
    if anchors is None:
        a = p.select("customer_id", F.col("product_id").alias("pid"))
        half = (a.join(b, "customer_id").where(F.col("pid") < F.col("other_id"))
                .groupBy("pid", "other_id").agg(F.count("*").alias("shared_buyers")))
        both = F.array(F.struct(F.col("pid").alias("product_id"), F.col("other_id"), F.col("shared_buyers")),
                       F.struct(F.col("other_id").alias("product_id"), F.col("pid").alias("other_id"),
                                F.col("shared_buyers")))
        co = half.select(F.inline(both))
    else:
        a = p.join(anchors.select("product_id").distinct(), "product_id", "left_semi")
        co = (a.join(b, "customer_id").where(F.col("product_id") != F.col("other_id"))
              .groupBy("product_id", "other_id").agg(F.count("*").alias("shared_buyers")))
    na = norms.select("product_id", F.col("n").alias("na"))
    nb = norms.select(F.col("product_id").alias("other_id"), F.col("n").alias("nb"))
    return (co.join(na, "product_id").join(nb, "other_id")
            .select("product_id", "other_id", "shared_buyers",
                    (F.col("shared_buyers") / F.sqrt(F.col("na") * F.col("nb"))).alias("similarity")))


def similar_products(similarity: DataFrame, buyer_counts: DataFrame, k: int = 5,
                     anchors: DataFrame | None = None) -> DataFrame:
    """Top-k most similar other sold products per anchor, padded with zero-similarity products.

    Ranking is by similarity rounded to 6 decimals, descending, then id. An
    anchor with fewer than k neighbours is padded with the lowest sold ids it
    does not already list: the k + 1 lowest sold ids always suffice, so they
    are read once as a scalar subquery (bounded by k) and merged with array
    functions, with no cross join against the catalogue.
    """
    w = Window.partitionBy("product_id").orderBy(F.desc(F.round("similarity", 6)), F.asc("other_id"))
    top = (similarity.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
           .groupBy("product_id")
           .agg(F.array_sort(F.collect_list(F.struct("rank", "other_id", "similarity"))).alias("top")))
    lowest = (buyer_counts.select("product_id").orderBy("product_id").limit(k + 1)
              .agg(F.array_sort(F.collect_list("product_id")))).scalar()
    sold = buyer_counts.select("product_id")
    if anchors is not None:
        sold = sold.join(anchors.select("product_id").distinct(), "product_id", "left_semi")
    base = (sold.join(top, "product_id", "left")
            .withColumn("top", F.coalesce("top", F.array().cast("array<struct<rank:int,other_id:int,similarity:double>>")))
            .withColumn("_lowest", lowest))
    listed = F.transform("top", lambda s: s["other_id"])
    free = F.filter("_lowest", lambda x: (x != F.col("product_id")) & ~F.array_contains(listed, x))
    pad = F.slice(free, 1, F.greatest(F.lit(k) - F.size("top"), F.lit(0)))
    pad_rows = F.transform(pad, lambda x, i: F.struct((F.size("top") + i + 1).alias("rank"), x.alias("other_id"),
                                                         F.lit(0.0).alias("similarity")))
    ranked = base.select("product_id", F.inline(F.concat(
        F.transform("top", lambda s: F.struct(s["rank"].cast("int").alias("rank"), s["other_id"].alias("other_id"),
                                              s["similarity"].alias("similarity"))),
        pad_rows)))
    names = buyer_counts.select(F.col("product_id").alias("other_id"), F.col("product_name").alias("other_name"))
    return (ranked.join(names, "other_id", "left")
            .select("product_id", F.col("rank").cast("int").alias("rank"), "other_id", "other_name", "similarity"))


def resolve_product_name(buyer_counts: DataFrame) -> DataFrame:
    """One id per sold product name: the one with most buyers, ties to the smaller id."""
    by_name = Window.partitionBy("product_name")
    w = by_name.orderBy(F.desc("buyers"), F.asc("product_id"))
    return (buyer_counts.withColumn("candidates", F.count("*").over(by_name))
            .withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("product_name", "product_id", "buyers", "candidates"))


def _cells(row: np.ndarray, ids: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ids that occur in the sorted ``columns``."""
    place = np.minimum(np.searchsorted(columns, ids), len(columns) - 1)
    known = columns[place] == ids
    return row[known], place[known]


def _scores(bought: pa.Table, near: pa.Table, k: int) -> pa.Table:
    """The best ``k`` products of one block for one group of customers, by a product of two matrices."""
    items, others = (np.unique(near[c].to_numpy()) for c in ("item", "other_id"))
    similarity = np.zeros((len(items), len(others)))
    similarity[np.searchsorted(items, near["item"]), np.searchsorted(others, near["other_id"])] = near["similarity"]
    customers, row = np.unique(bought["customer_id"].to_numpy(), return_inverse=True)
    order = np.argsort(row, kind="stable")
    row, product = row[order], bought["product_id"].to_numpy()[order]
    found = []
    step = max(1, 4_000_000 // max(1, len(items), len(others)))
    for first in range(0, len(customers) if len(others) else 0, step):
        mine = slice(*np.searchsorted(row, [first, first + step]))
        at, ids = row[mine] - first, product[mine]
        basket = np.zeros((min(step, len(customers) - first), len(items)))
        basket[_cells(at, ids, items)] = 1
        score = basket @ similarity
        score[_cells(at, ids, others)] = 0  # bought already
        rounded = np.floor(score * 1e6 + 0.5)
        best = np.argsort(np.where(score > 0, -rounded, np.inf), axis=1, kind="stable")[:, :k]
        who = np.repeat(np.arange(len(score)), best.shape[1])
        best = best.ravel()
        kept = score[who, best] > 0
        who, best = who[kept], best[kept]
        found.append((customers[first + who], others[best], score[who, best], rounded[who, best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [[]] * 4
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.float64(), pa.float64()))],
                                ["customer_id", "product_id", "score", "rounded"])


def customer_recommendations(pairs: DataFrame, similarity: DataFrame, k: int = 5, group_pairs: int = 100_000,
                             block_cells: int = 4_000_000) -> DataFrame:
    """Per customer, the k unbought products with the highest summed similarity to what they bought.

    Customers are dealt into groups of about ``group_pairs`` purchases and products into blocks for which the
    similarity matrix has about ``block_cells`` cells. Each task multiplies one group by one block and passes on
    its best k per customer, so the scores of all customers and products never exist as rows. Similarities are
    repeated per group, not per purchase. A customer has at most one pair per product, so none outgrows a task.
    """
    pairs = pairs.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    n_pairs, n_products = pairs.agg(F.count("*"), F.approx_count_distinct("product_id")).first()
    groups, blocks = max(1, -(-n_pairs // group_pairs)), max(1, -(-n_products ** 2 // block_cells))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def share(column: str, n: int):
        return F.pmod(F.xxhash64(column), F.lit(n)).cast("int")

    bought = pairs.select(F.col("customer_id").cast("long"), F.col("product_id").cast("int"), share("customer_id", groups).alias("part"),
                          every(blocks).alias("block"))
    near = similarity.select(F.col("product_id").alias("item"), "other_id", "similarity", share("other_id", blocks).alias("block"),
                             every(groups).alias("part"))
    keys = ["part", "block"]
    best = bought.groupBy(*keys).cogroup(near.groupBy(*keys)).applyInArrow(
        lambda left, right: _scores(left, right, k), "customer_id long, product_id int, score double, rounded double")
    w = Window.partitionBy("customer_id").orderBy(F.desc("rounded"), F.asc("product_id"))
    return (best.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("customer_id", "rank", "product_id", "score"))


def popular_recommendations(pairs: DataFrame, customers: DataFrame, k: int = 5) -> DataFrame:
    """Per customer, the k products with most buyers that they lack, ties to the smaller id.

    The ranking of all products is one array, bounded by the catalogue. Of it a customer needs only the
    first k more than they own.
    """
    counts = pairs.groupBy("product_id").agg((-F.count("*")).alias("n"))
    ranking = counts.agg(F.transform(F.array_sort(F.collect_list(F.struct("n", "product_id"))), lambda s: s["product_id"])).scalar()
    owned = (pairs.join(customers, "customer_id", "left_semi").groupBy("customer_id")
             .agg(F.collect_set("product_id").alias("owned")).withColumn("ranking", ranking))
    head = F.slice("ranking", F.lit(1), F.size("owned") + k)
    return owned.select("customer_id", F.explode(F.slice(F.array_except(head, "owned"), 1, k)).alias("product_id"))


def recommendation_backtest(before: DataFrame, after: DataFrame, recommend: dict) -> DataFrame:
    """Score recommendation methods on purchases they have not seen; always one row per method.

    ``before`` and ``after`` are customer-product pairs of two periods. Targets are the products a customer bought
    only afterwards; customers with a pair before and a target take part. Each function in ``recommend``
    gets the earlier pairs and these customers and returns ``customer_id`` and ``product_id``.
    """
    both = ["customer_id", "product_id"]
    targets = (after.select(*both).distinct().join(before.select(*both), both, "left_anti")
               .join(before.select("customer_id").distinct(), "customer_id", "left_semi"))
    customers = targets.select("customer_id").distinct()
    n_customers, n_targets = customers.agg(F.count("*")).scalar(), targets.agg(F.count("*")).scalar()
    rows = []
    for method, function in recommend.items():
        given = function(before, customers).select(*both)
        counts = given.join(targets.withColumn("hit", F.lit(True)), both, "left").agg(
            F.count("*").alias("recommended"), F.count("hit").alias("hits"),
            F.count_distinct(F.when(F.col("hit"), F.col("customer_id"))).alias("customers_hit"))
        rows.append(counts.select(F.lit(method).alias("method"), n_customers.alias("customers"), n_targets.alias("targets"),
                                  "recommended", "hits", "customers_hit"))
    return reduce(DataFrame.unionByName, rows).withColumns({
        "hit_rate": F.try_divide("customers_hit", "customers"), "precision_at_k": F.try_divide("hits", "recommended"),
        "recall_at_k": F.try_divide("hits", "targets")})


def unsold_products(products: DataFrame, variants: DataFrame, sold: DataFrame) -> DataFrame:
    """Catalogue products with no sales line, with their number of variants."""
    counts = variants.groupBy(F.col("product_id").alias("id")).agg(F.count("*").alias("variants"))
    return (products.join(sold.select(F.col("product_id").alias("id")), "id", "left_anti")
            .join(counts, "id", "left")
            .select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "category_id",
                    "is_active", F.coalesce("variants", F.lit(0).cast("bigint")).alias("variants"), "created_at"))


def interaction_matrix(pairs: DataFrame, cells: int = 4_000_000) -> DataFrame:
    """A 0/1 customer x product table, one column per sold product (small catalogues only).

    Customers stay lists of products until they are written out, at most ``cells`` cells at a time, so a task's
    memory depends neither on its customers nor on the catalogue; the sparse pairs are the scalable form.
    """
    ids = np.array(sorted(r[0] for r in pairs.select("product_id").dropna().distinct().collect()), dtype="int64")
    columns = sorted(range(len(ids)), key=lambda k: str(ids[k]))
    names = ["customer_id", *(f"product_{ids[k]}" for k in columns)]
    step = max(1, cells // len(names))

    def widen(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                bought = part.column("products")
                matrix = np.zeros((len(ids), part.num_rows), dtype="int32")
                matrix[np.searchsorted(ids, bought.flatten().to_numpy()),
                       np.repeat(np.arange(part.num_rows), bought.value_lengths().to_numpy())] = 1
                yield pa.RecordBatch.from_arrays([part.column("customer_id"), *(pa.array(matrix[k]) for k in columns)], names)

    schema = ", ".join([f"customer_id {dict(pairs.dtypes)['customer_id']}", *(f"`{name}` int" for name in names[1:])])
    return pairs.groupBy("customer_id").agg(F.collect_set("product_id").alias("products")).mapInArrow(widen, schema)


def minhash_signatures(pairs: DataFrame, num_hashes: int = 64) -> DataFrame:
    """MinHash signature of every product's buyer set, as a plain aggregation.

    Each signature component is the minimum over the product's buyers of one
    seeded 64-bit hash of the customer id, so the signature is built with
    partial aggregation and no per-product buyer list is ever materialised.
    """
    p = pairs.select("customer_id", "product_id")
    mins = [F.min(F.xxhash64(F.lit(i), F.col("customer_id"))).alias(f"h{i}") for i in range(num_hashes)]
    sig = p.groupBy("product_id").agg(F.count("*").alias("buyers"), *mins)
    return sig.select("product_id", "buyers", F.array(*[F.col(f"h{i}") for i in range(num_hashes)]).alias("sig"))


def approx_similar_products(pairs: DataFrame, min_similarity: float = 0.3, missed: float = 0.02) -> DataFrame:
    """Approximate cosine neighbours from MinHash signatures with LSH banding.

    Products whose signatures agree in one of the banded components become
    candidates. Two products of cosine ``min_similarity`` have a Jaccard of at
    least its square, which they reach when all buyers of one also bought the
    other; there are so many bands that even such a pair is missed with
    probability ``missed`` only. Bands of one component need the fewest hashes
    for that, and their buckets hold no more than one customer's products.
    The Jaccard estimate is the share of equal components, enough of them for a
    standard error of a sixth at the lowest Jaccard, converted to cosine
    with the exact buyer counts: cos = J (|A| + |B|) / ((1 + J) sqrt(|A| |B|)).
    A pair is kept if its cosine may reach ``min_similarity``, that is with the
    Jaccard estimate two standard errors up, so some pairs lie a little below.
    """
    lowest = min_similarity ** 2
    bands = math.ceil(math.log(missed) / math.log(1 - lowest)) if lowest < 1 else 1
    num_hashes = max(64, bands, math.ceil(36 * (1 - lowest) / lowest))
    sig = minhash_signatures(pairs, num_hashes)
    banded = sig.select("product_id", F.posexplode(F.slice("sig", 1, bands)).alias("band", "bucket"))
    a = banded.select("band", "bucket", F.col("product_id").alias("pa"))
    b = banded.select("band", "bucket", F.col("product_id").alias("pb"))
    cand = a.join(b, ["band", "bucket"]).where(F.col("pa") < F.col("pb")).select("pa", "pb").distinct()
    sa = sig.select(F.col("product_id").alias("pa"), F.col("sig").alias("sa"), F.col("buyers").alias("na"))
    sb = sig.select(F.col("product_id").alias("pb"), F.col("sig").alias("sb"), F.col("buyers").alias("nb"))
    eq = F.size(F.filter(F.arrays_zip("sa", "sb"), lambda z: z["sa"] == z["sb"])) / F.lit(float(num_hashes))
    est = cand.join(sa, "pa").join(sb, "pb").withColumn("jaccard", eq)

    def cosine(jaccard):
        return jaccard * (F.col("na") + F.col("nb")) / ((1 + jaccard) * F.sqrt(F.col("na") * F.col("nb")))

    j = F.col("jaccard")
    half = (est.where(cosine(j + 2 * F.sqrt(j * (1 - j) / num_hashes)) >= min_similarity)
            .select("pa", "pb", "jaccard", cosine(j).alias("similarity_estimate")))
    both = F.array(F.struct(F.col("pa").alias("product_id"), F.col("pb").alias("other_id"), "jaccard", "similarity_estimate"),
                   F.struct(F.col("pb").alias("product_id"), F.col("pa").alias("other_id"), "jaccard", "similarity_estimate"))
    return half.select(F.inline(both))
