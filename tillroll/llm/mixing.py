"""Mix sources to target weights by entropy balancing, with DataFrame operations only.

Each document gets a rate, the expected number of its copies.  Among all rates
between 0 and ``most`` whose words add up to every source's target, the ones closest
to 1 in relative entropy are an exponential tilt of the document's size,

    rate = most / (1 + (most - 1) exp(-m size)),

with one multiplier m per source.  Newton steps on the convex dual find the
multipliers; each step sums over all sources at once.  Rates then become whole
copies so that every source stays close to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillroll.llm.shared import saved, unused_name

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1.0, 2.0, 3.0)
SHARDS = 64
CLASS_GROWTH = 1.05
TOLERANCE = 1e-4
MOST_STEPS = 60


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Target words per source from ``source``, ``source_size``: weights repeat over the sources in code-point order, null last.

    The targets add up to all words.  One that would exceed ``most`` times its
    source's size stops there, and the others share the excess by weight.  With
    sources in the order in which they reach that limit, running sums give the
    common factor of the rest for every number of stopped sources; the right one is
    the largest that the first of the rest can take.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    filling = Window.orderBy("limit", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    factor = ((F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
              / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (sizes.withColumn("weight", weight).withColumn("limit", most * F.col("source_size") / F.col("weight"))
            .withColumn("factor", factor)
            .withColumn("factor", F.max(F.when(F.col("factor") <= F.col("limit"), F.col("factor"))).over(everything))
            .select("source", "source_size", F.least(
                most * F.col("source_size"), F.coalesce(F.col("factor") * F.col("weight"), most * F.col("source_size"))).alias("target")))


def _rate(size: Column, most: float) -> Column:
    return most / (1 + (most - 1) * F.exp(-F.greatest(F.lit(-500.0), F.least(F.lit(500.0), F.col("multiplier") * size))))


def balance(counts: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """Multiplier per source, from its number of documents by size and its target.

    A Newton step that leaves the interval known to hold the solution is replaced
    by the interval's middle, or by doubling while one end is open.  Sizes are
    relative to their source's mean.
    """
    counts = counts.where("size > 0")
    state = saved(counts.groupBy("source").agg((F.sum(F.col("size") * F.col("docs")) / F.sum("docs")).alias("mean"))
                  .join(targets, F.expr("source <=> target_source")).select(
        "source", "mean", "target", F.lit(0.0).alias("multiplier"), F.lit(None).cast("double").alias("low"),
        F.lit(None).cast("double").alias("high"), F.lit(1.0).alias("error")), "balance")
    size, rate = F.col("size") / F.col("mean"), F.col("rate")
    for _ in range(MOST_STEPS):
        sums = (counts.withColumnRenamed("source", "of").join(state, F.expr("of <=> source"))
                .withColumn("rate", _rate(size, most))
                .groupBy("source", "mean", "target", "multiplier", "low", "high").agg(
                    F.sum(F.col("docs") * F.col("size") * rate).alias("words"),
                    F.sum(F.col("docs") * F.col("size") * size * rate * (1 - rate / most)).alias("slope")))
        over = F.col("words") > F.col("target")
        step = F.col("multiplier") - (F.col("words") - F.col("target")) / F.col("slope")
        middle = (F.when(F.col("low").isNull(), F.least(2 * F.col("high"), F.col("high") - 1))
                  .when(F.col("high").isNull(), F.greatest(2 * F.col("low"), F.col("low") + 1))
                  .otherwise((F.col("low") + F.col("high")) / 2))
        inside = ((F.col("slope") > 0) & (F.col("low").isNull() | (step > F.col("low")))
                  & (F.col("high").isNull() | (step < F.col("high"))) & (F.abs(step - F.col("multiplier")) < 8 + F.abs("multiplier")))
        error = F.abs(F.col("words") - F.col("target")) / F.greatest("target", F.lit(1.0))
        state = saved(sums.withColumn("low", F.when(over, F.col("low")).otherwise(F.col("multiplier")))
                      .withColumn("high", F.when(over, F.col("multiplier")).otherwise(F.col("high")))
                      .select("source", "mean", "target",
                              F.when(error <= TOLERANCE, F.col("multiplier")).when(inside, step).otherwise(middle).alias("multiplier"),
                              "low", "high", error.alias("error")), "balance")
        if not state.where(F.col("error") > TOLERANCE).where("high IS NULL OR low IS NULL OR high - low > 1e-9 * abs(high)").head(1):
            break
    else:
        raise RuntimeError(f"rates did not reach their targets within {MOST_STEPS} steps")
    return state.select("source", "mean", "multiplier")


def _whole_copies(classes: DataFrame, most: int) -> DataFrame:
    """Whole numbers of copies for each size class of each source.

    Goes through a source's classes from large to small documents and hands the
    words that rounding left over to the next class.  There are at most a few
    hundred classes, however many documents.
    """
    folded = F.aggregate(
        F.reverse(F.array_sort(F.collect_list(F.struct("mean_size", "size_class", "docs", "words")))),
        F.expr("named_struct('carry', 0D, 'done', array_repeat(named_struct('size_class', 0, 'copies', 0L), 0))"),
        lambda state, one: F.struct(
            (state.carry + one.words - _class_copies(state, one, most) * one.mean_size).alias("carry"),
            F.concat(state.done, F.array(F.struct(one.size_class.alias("size_class"), _class_copies(state, one, most).alias("copies")))).alias("done")))
    return (classes.groupBy("source").agg(folded.alias("folded")).select("source", F.explode("folded.done").alias("c"))
            .select("source", "c.size_class", "c.copies"))


def _class_copies(state: Column, one: Column, most: int) -> Column:
    return F.least(F.greatest(F.round((state.carry + one.words) / one.mean_size), F.lit(0.0)), most * one.docs.cast("double")).cast("long")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = 3) -> DataFrame:
    """Number of copies of every document that mixes the sources to their targets.

    Takes ``doc_id``, ``text`` and ``source`` and ignores other columns.  Returns one row
    per row of ``docs``: ``doc_id``, ``size`` (words), ``source_size``, ``target`` (see
    ``source_targets``), ``copies`` (0 to ``most``) and ``taken`` (words).  Reruns agree.
    Documents without words (null texts too) are taken once.  A null source is a source.
    """
    sized = saved(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
                  .withColumn("size_class", F.when(F.col("size") > 0, F.floor(F.log(F.col("size")) / F.log(F.lit(CLASS_GROWTH)))).otherwise(-1).cast("int"))
                  .withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(SHARDS)).cast("int")), "sizes")
    counts = saved(sized.groupBy("source", "size").agg(F.count("*").alias("docs"), F.first("size_class").alias("size_class")), "counts")
    targets = saved(source_targets(counts.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size")), weights, most), "targets")
    named = targets.withColumnRenamed("source", "target_source")
    full = F.col("target") >= most * F.col("source_size") * (1 - 1e-9)
    multipliers = balance(counts.join(named, F.expr("source <=> target_source")).where(~full).select(counts.columns), named.where(~full), most)
    known = multipliers.withColumnRenamed("source", "of")
    rates = counts.where("size > 0").join(known, F.expr("source <=> of"), "left").withColumn(
        "rate", F.coalesce(_rate(F.col("size") / F.col("mean"), most), F.lit(float(most))))
    classes = saved(rates.groupBy("source", "size_class").agg(
        (F.sum(F.col("size") * F.col("docs")) / F.sum("docs")).alias("mean_size"), F.sum("docs").alias("docs"),
        F.sum(F.col("size") * F.col("docs") * F.col("rate")).alias("words")), "classes")
    copies = _whole_copies(classes, most).withColumnsRenamed({"source": "of", "size_class": "of_class"})
    shards = sized.groupBy("source", "size_class", "shard").agg(F.count("*").alias("own"))
    in_class = Window.partitionBy("source", "size_class")
    places = (shards.withColumn("before", F.sum("own").over(in_class.orderBy("shard")) - F.col("own"))
              .withColumn("docs", F.sum("own").over(in_class))
              .join(copies, F.expr("source <=> of AND size_class = of_class"), "left")
              .select(F.col("source").alias("of"), F.col("size_class").alias("of_class"), F.col("shard").alias("of_shard"), "before", "docs", "copies"))
    place = F.row_number().over(Window.partitionBy("source", "size_class", "shard").orderBy("size", "doc_id")) + F.col("before")
    share = lambda at: F.floor(at * F.col("copies") / F.col("docs"))
    return (sized.join(places, F.expr("source <=> of AND size_class = of_class AND shard = of_shard"))
            .withColumn("place", place).withColumn("copies", F.coalesce(share(F.col("place")) - share(F.col("place") - 1), F.lit(1)))
            .join(named, F.expr("source <=> target_source"))
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents as often as a mix takes them, with their columns unchanged; each ``doc_id`` must be unique."""
    taken = unused_name(docs)
    copies = mix.where("copies > 0").select(F.col("doc_id").alias(taken), F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return docs.join(copies, F.col("doc_id") == F.col(taken)).select([docs[c] for c in docs.columns])
