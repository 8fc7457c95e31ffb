"""The stored warehouse: loads in any order, corrections and withdrawals.

Parquet has no MERGE, so each load writes what it changes, and reading puts
the changes together:

    <root>/dim_grade/                     the grade scale, seeded once
    <root>/<table>/version=<v>/           members that version v added, replaced or deleted
    <root>/log/<headers|courses>/version=<v>/   rows of the documents that version v touched
    <root>/commits/version=<v>/           one row, written after everything else

Every stored row keeps the place in arrival order of the document that decided
it, (batch_id, doc_id, line_no).  A document therefore replaces exactly what it
should, however late it comes, and nothing is built again.  A load meets only the
stored rows of its own students, and its changes say what they added or altered,
so what a load costs follows from its own size.  What is new is
decided row by row: a repeated row is skipped, and a document of which a part
was missing is judged again as a whole, with all its rows, once more arrives.

A batch that should not have been delivered can be withdrawn: what it decided
is decided again from the log without it.

A version becomes visible only when its commit row exists, and the next load
overwrites whatever a failed one left.  Once COMPACT_AFTER changes lie on top of
each other, they are written together as a new base.  A load that completes no
document only adds to the log.  A warehouse root has one
writer at a time; readers may run alongside.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradebook import schemas
from gradebook.functions.grades import GRADE_SCALE
from gradebook.functions.keys import natural_key_id
from gradebook.operators.metrics import grade_count_columns
from gradebook.operators.warehouse import (
    DOCUMENT, ROW, TABLE_KEYS, Warehouse, added_counts, course_term_tables, dealt, decided_tables, delivered_counts,
    derive_load, empty_warehouse, is_complete, replaced_rows, replacing_rows, seed_grades, signed_grades, values_of,
)

DECIDED_TABLES = ["dim_student", "dim_course", "dim_term", "fact_enrollment", "fact_student_term"]
#: Tables that grow with the number of students.
STUDENT_TABLES = {"dim_student": "student_no", "fact_enrollment": "student_key", "fact_student_term": "student_key"}
#: A load of more students than this meets all stored rows; the ids of fewer are sent to every task.
SENT_STUDENTS = 2_000_000
COMPACT_AFTER = 12
# Table writes of one version submitted at the same time.
WRITE_THREADS = 4

_COMMIT = "committed_at timestamp, since int, batches array<bigint>, withdrawn bigint, changed boolean, version int"
#: Table schemas by grade scale; a schema follows from the plan that builds its table.
_SCHEMAS: dict[tuple, dict[str, T.StructType]] = {}
_ORIGIN = T.StructType([schemas.COURSE_RECORDS[c] for c in ROW])
_CHANGE = T.StructType([T.StructField("origin", _ORIGIN), T.StructField("replaced_grade_key", T.IntegerType()),
                        T.StructField("deleted", T.BooleanType()), T.StructField("added", T.BooleanType()),
                        T.StructField("differs", T.BooleanType())])


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Of the rows with one key, that of the latest version."""
    return rows.groupBy(*keys).agg(F.max_by(F.struct("*"), "version").alias("row")).select("row.*")


class WarehouseStore:
    """The warehouse under one root folder, read and written by version."""

    def __init__(self, spark: SparkSession, root: str, scale=None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.scale = scale or GRADE_SCALE
        self._commits: list | None = None

    # ------------------------------------------------------------ reading

    def commits(self) -> list:
        """The commit rows in order, one per load."""
        if self._commits is None:
            try:
                rows = self.spark.read.schema(_COMMIT).parquet(f"{self.root}/commits").collect()
            except AnalysisException:
                rows = []
            self._commits = sorted(rows, key=lambda r: r.version)
        return self._commits

    def latest_version(self) -> int | None:
        return self.commits()[-1].version if self.commits() else None

    def batches(self) -> set[int]:
        """The batches whose documents are in the warehouse, or wait for missing parts."""
        known: set[int] = set()
        for commit in self.commits():
            known |= set(commit.batches)
            known.discard(commit.withdrawn)
        return known

    def _schema(self, table: str) -> T.StructType:
        scale = tuple(map(tuple, self.scale))
        if scale not in _SCHEMAS:
            _SCHEMAS[scale] = {name: df.schema for name, df in empty_warehouse(self.spark, self.scale).tables().items()}
        return _SCHEMAS[scale][table]

    def _or_empty(self, table: str, version: int | None = None) -> DataFrame:
        current = self._current(table, version)
        return self.spark.createDataFrame([], self._schema(table)) if current is None else current.drop("origin")

    def _versions(self, version: int | None) -> list[int]:
        """The versions whose rows make up the tables as of a version."""
        version = self.latest_version() if version is None else version
        since = next((c.since for c in self.commits() if c.version == version), 1)
        return [c.version for c in self.commits() if c.changed and since <= c.version <= (version or 0)]

    def _stored(self, table: str, versions: list[int]) -> DataFrame:
        """The rows that some versions wrote."""
        fields = T.StructType([*self._schema(table), *_CHANGE, T.StructField("version", T.IntegerType())])
        parts = [f"{self.root}/{table}/version={v}" for v in versions]
        return self.spark.read.schema(fields).option("basePath", f"{self.root}/{table}").parquet(*parts)

    def _current(self, table: str, version: int | None = None, students: DataFrame | None = None) -> DataFrame | None:
        """The members of a table with their origins, as of a version; None before the first load.

        With ``students`` (student_no, student_key; few enough to be sent to every
        task), tables by student have only their rows, picked before any shuffle.
        """
        written = self._versions(version)
        if not written:
            return None

        def stored(some: list[int]) -> DataFrame:
            rows = self._stored(table, some)
            if students is None or table not in STUDENT_TABLES:
                return rows
            return rows.join(F.broadcast(students.select(STUDENT_TABLES[table])), STUDENT_TABLES[table], "left_semi")

        rows = stored(written[:1])
        if written[1:]:
            changed = _newest(stored(written[1:]), TABLE_KEYS[table])
            rows = rows.join(changed.select(TABLE_KEYS[table]), TABLE_KEYS[table], "left_anti").unionByName(changed)
        return rows.filter("not deleted").select(*self._schema(table).names, "origin")

    def read(self, version: int | None = None) -> Warehouse:
        """The warehouse as of the latest version, or an earlier one."""
        tables = {name: self._or_empty(name, version) for name in TABLE_KEYS}
        if self.latest_version() is None:
            return Warehouse(dim_grade=seed_grades(self.spark, self.scale), **tables)
        return Warehouse(dim_grade=self.spark.read.schema(self._schema("dim_grade")).parquet(f"{self.root}/dim_grade"), **tables)

    def _log(self, batches: set[int] | None = None) -> tuple[DataFrame, DataFrame]:
        """Headers and course rows, with ``accepted``, of some or all batches that are not withdrawn."""
        live = F.lit(True) if batches is None else F.col("batch_id").isin(*batches)
        for commit in self.commits():
            if commit.withdrawn is not None:
                live &= (F.col("batch_id") != commit.withdrawn) | (F.col("version") > commit.version)

        def part(name: str, schema: T.StructType, keys: list[str]) -> DataFrame:
            fields = T.StructType([*schema, *T.StructType.fromDDL("accepted boolean, version int")])
            rows = self.spark.read.schema(fields).parquet(f"{self.root}/log/{name}")
            rows = rows.filter(live & (F.col("version") <= self.latest_version()))
            # The rows of one version are distinct.
            return (rows if self.latest_version() == 1 else _newest(rows.repartition(*DOCUMENT), keys)).drop("version")
        return part("headers", schemas.STUDENT_RECORDS, DOCUMENT), part("courses", schemas.COURSE_RECORDS, ROW)

    # ------------------------------------------------------------ loading

    def apply(self, headers: DataFrame, courses: DataFrame) -> int | None:
        """Take in what is new in a record log; return the resulting version."""
        headers, courses = headers.select(schemas.STUDENT_RECORDS.names), courses.select(schemas.COURSE_RECORDS.names)
        version = max(1, (self.latest_version() or 0) + 1)
        known = self.batches()
        arriving = set(batch_ids(headers, courses)) if known else set()
        counted, n_rows = None, courses.count()
        if known & arriving:
            old_headers, old_courses = self._log(known & arriving)
            new_headers = headers.join(old_headers.select(DOCUMENT), DOCUMENT, "left_anti")
            new_courses = courses.join(old_courses.select(ROW), ROW, "left_anti")
            touched = self._staged(new_headers.select(DOCUMENT).union(new_courses.select(DOCUMENT)).distinct(), f"log/touched/version={version}")
            if touched.isEmpty():
                return self.latest_version()
            again = [old.join(touched, DOCUMENT, "left_semi") for old in (old_headers, old_courses)]
            headers, courses = new_headers.unionByName(again[0].drop("accepted")), new_courses.unionByName(again[1].drop("accepted"))
            if not again[0].filter("accepted").isEmpty():
                counted = derive_load(None, again[1].filter("accepted"), again[0].filter("accepted"), self.scale, distinct=True)

        headers, courses = self._write_log(headers, courses, version, n_rows)
        arriving = arriving or set(batch_ids(headers, courses))
        if not arriving:
            return self.latest_version()
        if counted is None and headers.filter("accepted").isEmpty():
            self._seed()
            self._commit(version, batches=sorted(arriving), changed=False)
            return version
        load = derive_load(None, courses.filter("accepted"), headers.filter("accepted"), self.scale, distinct=True, n_rows=courses.count())
        delivered = delivered_counts(load)
        if counted:
            delivered = delivered.union(_negative(delivered_counts(counted)))
        changes = {}
        students = self._students(headers.filter("accepted"), courses.filter("accepted"), version) if self._versions(None) else None
        for name, offered in decided_tables(load, self.scale).items():
            current = self._current(name, students=students)
            changes[name] = offered if current is None else replacing_rows(name, offered, current)
        self._write(version, changes, delivered, sorted(arriving))
        return version

    def _students(self, headers: DataFrame, courses: DataFrame, version: int) -> DataFrame | None:
        """student_no and student_key of the students in some records; None if there are too many to send to every task."""
        numbers = headers.select("student_no").union(courses.select("student_no")).distinct()
        students = self._staged(numbers.withColumn("student_key", natural_key_id(F.col("student_no"))), f"log/students/version={version}")
        return students if students.count() <= SENT_STUDENTS else None

    def _write_log(self, headers: DataFrame, courses: DataFrame, version: int, n_rows: int) -> tuple[DataFrame, DataFrame]:
        """Write the distinct rows of a load once, marked with whether their documents are accepted."""
        yes = F.lit(True).alias("yes")
        complete = headers.filter(is_complete()).select(*DOCUMENT, yes).distinct()
        worded = courses.select(*DOCUMENT, yes).distinct()
        accepted = F.coalesce("yes", F.lit(False))
        headers = headers.dropDuplicates(DOCUMENT).join(worded, DOCUMENT, "left").withColumn("accepted", accepted & is_complete()).drop("yes")
        courses = dealt(courses, n_rows, *DOCUMENT).dropDuplicates(ROW).join(complete, DOCUMENT, "left").withColumn("accepted", accepted).drop("yes")
        with ThreadPoolExecutor(max_workers=2) as pool:
            parts = [pool.submit(self._staged, df, f"log/{name}/version={version}") for name, df in (("headers", headers), ("courses", courses))]
            return tuple(p.result() for p in parts)

    def withdraw(self, batch_id: int) -> int | None:
        """Take a batch back out, as if it had never arrived; it can be loaded again later."""
        if batch_id not in self.batches():
            return self.latest_version()
        version = self.latest_version() + 1
        headers, courses = (part.filter("accepted") for part in self._log())
        gone = F.col("batch_id") == batch_id
        left_headers, left = headers.filter(~gone), courses.filter(~gone)
        students = self._students(headers.filter(gone), courses.filter(gone), version)
        theirs = [left_headers, left]
        if students is not None:
            theirs = [df.join(F.broadcast(students.select("student_no")), "student_no", "left_semi") for df in theirs]
        of_students = derive_load(None, theirs[1], theirs[0], self.scale, distinct=True)
        offered = decided_tables(of_students, self.scale)
        changes = {}
        for name in DECIDED_TABLES:
            keys = TABLE_KEYS[name]
            lost = replaced_rows(name, self._current(name, students=students).filter(F.col("origin.batch_id") == batch_id)).drop("old_origin")
            if name in ("dim_course", "dim_term"):  # any student's rows may decide these
                rest = left.join(lost.select(keys), keys, "left_semi")
                offered[name] = decided_tables(derive_load(None, rest, left_headers, self.scale, distinct=True), self.scale)[name]
            changes[name] = (lost.join(offered[name], keys, "left")
                             .withColumns({"deleted": F.col("origin").isNull(), "added": F.lit(False),
                                           "differs": ~F.col("old").eqNullSafe(values_of(name, offered[name]))}).drop("old"))
        undone = delivered_counts(derive_load(None, courses.filter(gone), headers.filter(gone), self.scale, distinct=True))
        self._write(version, changes, _negative(undone), [], batch_id)
        return version

    # ------------------------------------------------------------ writing

    def _seed(self) -> None:
        if self.latest_version() is None:
            seed_grades(self.spark, self.scale).write.mode("overwrite").parquet(f"{self.root}/dim_grade")

    def _staged(self, df: DataFrame, path: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{self.root}/{path}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{path}")

    def _write(self, version: int, changes: dict[str, DataFrame], delivered: DataFrame, batches: list[int], withdrawn: int | None = None) -> None:
        """Write the changes of all tables, then the commit row.

        Independent table writes are submitted together, so that the cluster
        overlaps them.  Course statistics follow from the enrollments written.
        """
        self._seed()
        counted = ["passed", "failed"]
        total = added_counts(self._or_empty("fact_course_pass_delivered"), delivered, counted)
        changes = {**changes, "fact_course_pass_delivered": total.withColumn("deleted", F.expr("passed + failed = 0"))}
        self._write_tables(version, changes)

        grades = grade_count_columns(self.scale)
        enrollments = self.spark.read.schema(T.StructType([*self._schema("fact_enrollment"), *_CHANGE])).parquet(
            f"{self.root}/fact_enrollment/version={version}")
        counts = added_counts(self._or_empty("fact_course_term"), signed_grades(enrollments, self.scale), grades)
        taken = " + ".join(grades)
        none = counts.filter(f"{taken} = 0").select("course_key", "term_key").withColumn("deleted", F.lit(True))
        terms, passes = course_term_tables(counts.filter(f"{taken} > 0"), self.scale)
        self._write_tables(version, {"fact_course_term": terms.unionByName(none, True), "fact_course_pass": passes.unionByName(none, True)})
        self._commit(version, batches=batches, withdrawn=withdrawn)
        if version - self.commits()[-1].since >= COMPACT_AFTER:
            self._write_tables(version + 1, {name: self._current(name) for name in TABLE_KEYS})
            self._commit(version + 1, since=version + 1)

    def _write_tables(self, version: int, changes: dict[str, DataFrame]) -> None:
        def write(name: str) -> None:
            rows = changes[name]
            for field in _CHANGE:
                if field.name not in rows.columns:
                    # Without a word on it, a row is a member that was not there before.
                    rows = rows.withColumn(field.name, F.lit({"deleted": False, "added": True}.get(field.name)).cast(field.dataType))
            rows = rows.withColumn("deleted", F.coalesce("deleted", F.lit(False)))
            rows.select(*self._schema(name).names, *_CHANGE.names).write.mode("overwrite").parquet(f"{self.root}/{name}/version={version}")

        with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
            for done in [pool.submit(write, name) for name in changes]:
                done.result()

    def _commit(self, version: int, since: int | None = None, batches: list[int] | tuple = (), withdrawn: int | None = None,
                changed: bool = True) -> None:
        """Make a version visible; ``changed`` says whether it wrote tables, or only rows of the log."""
        since = since or (self.commits()[-1].since if self.commits() else 1)
        row = self.spark.range(1).select(
            F.current_timestamp().alias("committed_at"), F.lit(since).alias("since"),
            F.array(*[F.lit(b) for b in batches]).cast("array<bigint>").alias("batches"), F.lit(withdrawn).cast("bigint").alias("withdrawn"),
            F.lit(changed).alias("changed"))
        row.write.mode("overwrite").parquet(f"{self.root}/commits/version={version}")
        self._commits = None

    # ------------------------------------------------------------ reports

    def _size(self, table: str, version: int | None = None) -> DataFrame:
        """One row: the members (n) of a table by student, counted from what each version added and deleted."""
        added, deleted = F.col("added"), F.col("deleted")
        written = self._versions(version)
        rows = self._stored(table, written) if written else self.spark.createDataFrame([], _CHANGE)
        return rows.agg((F.count_if(added & ~deleted) - F.count_if(~added & deleted)).alias("n"))

    def table_sizes(self) -> DataFrame:
        """table_name, n_rows of the eight warehouse tables."""
        tables = self.read().tables()
        return _stacked({name: self._size(name).toDF("n_rows") if name in STUDENT_TABLES else tables[name].agg(F.count(F.lit(1)).alias("n_rows"))
                         for name in schemas.WAREHOUSE_TABLES})

    def changes_between(self, earlier: int | None, later: int | None) -> DataFrame:
        """Per table: members before, added, removed, changed (surrogate keys aside) and after, from one version to another."""
        before, after = (self.read(v if v is not None else 0).tables() for v in (earlier, later))
        if earlier is None:
            before["dim_grade"] = before["dim_grade"].limit(0)
        # Versions without batches only write the same members together.
        loads = [c.version for c in self.commits() if c.changed and (c.batches or c.withdrawn is not None) and (earlier or 0) < c.version <= (later or 0)]
        parts = {}
        for name in schemas.WAREHOUSE_TABLES:
            if name in STUDENT_TABLES and len(loads) == 1:  # its own rows tell
                added, deleted = F.col("added"), F.col("deleted")
                changed = self._stored(name, loads).agg(
                    F.count_if(added & ~deleted).alias("n_added"), F.count_if(~added & deleted).alias("n_removed"),
                    F.count_if(~added & ~deleted & F.col("differs")).alias("n_changed"))
                parts[name] = self._size(name, earlier or 0).crossJoin(changed).select(
                    F.col("n").alias("n_before"), "n_added", "n_removed", "n_changed", (F.col("n") + F.col("n_added") - F.col("n_removed")).alias("n_after"))
                continue
            keys = TABLE_KEYS.get(name, ["grade"])
            surrogate = f"{name.removeprefix('dim_')}_key"
            values = F.struct(*[c for c in before[name].columns if c not in keys and c != surrogate], F.lit(1).alias("present"))
            old, new = before[name].select(*keys, values.alias("old")), after[name].select(*keys, values.alias("new"))
            both = old.join(new, keys, "full_outer")
            was, now = F.col("old").isNotNull(), F.col("new").isNotNull()
            parts[name] = both.agg(F.count_if(was).alias("n_before"), F.count_if(~was).alias("n_added"), F.count_if(~now).alias("n_removed"),
                                   F.count_if(was & now & ~F.col("old").eqNullSafe(F.col("new"))).alias("n_changed"),
                                   F.count_if(now).alias("n_after"))
        return _stacked(parts)


def _stacked(parts: dict[str, DataFrame]) -> DataFrame:
    """One row per table, named."""
    rows = [df.select(F.lit(name).alias("table_name"), "*") for name, df in parts.items()]
    out = rows[0]
    for row in rows[1:]:
        out = out.unionByName(row)
    return out


def _negative(counts: DataFrame) -> DataFrame:
    return counts.select("course_key", "term_key", (-F.col("passed")).alias("passed"), (-F.col("failed")).alias("failed"))


def create_warehouse(spark: SparkSession, root: str, scale=None) -> WarehouseStore:
    """Create an empty warehouse (version 0, grade scale seeded) unless one exists."""
    store = WarehouseStore(spark, root, scale)
    if store.latest_version() is None:
        store._seed()
        store._commit(0, changed=False)
    return store


def batch_ids(headers: DataFrame, courses: DataFrame) -> list[int]:
    """The distinct load batches of a record log, in order (one value per load run)."""
    ids = (headers.select("batch_id").unionByName(courses.select("batch_id"))
           .filter(F.col("batch_id").isNotNull()).distinct().orderBy("batch_id").collect())
    return [r[0] for r in ids]


def incremental_load(spark: SparkSession, headers: DataFrame, courses: DataFrame, root: str) -> DataFrame:
    """Load the record log batch by batch, in batch order, into the warehouse at ``root``.

    Returns one row per warehouse table with its row count after the last batch.
    """
    store = WarehouseStore(spark, root)
    for b in batch_ids(headers, courses):
        store.apply(headers.filter(F.col("batch_id") == b), courses.filter(F.col("batch_id") == b))
    return store.table_sizes()


def withdraw_batch(spark: SparkSession, headers: DataFrame, courses: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Load the whole record log, take one batch back out, and report what changed per table."""
    store = WarehouseStore(spark, root)
    store.apply(headers, courses)
    before = store.latest_version()
    return store.changes_between(before, store.withdraw(batch_id)).drop("n_added")


def backfill_history(spark: SparkSession, headers: DataFrame, courses: DataFrame, root: str) -> DataFrame:
    """Load a record log from its newest batch back to its oldest; report what each batch changed per table.

    The headers of a batch arrive before its course rows, in a load of their own.
    """
    store = WarehouseStore(spark, root)
    for batch in reversed(batch_ids(headers, courses)):
        before = store.latest_version()
        own_headers, own_courses = (df.filter(F.col("batch_id") == batch) for df in (headers, courses))
        store.apply(own_headers, own_courses.limit(0))
        store.apply(own_headers.limit(0), own_courses)
        changes = store.changes_between(before, store.latest_version()).select("table_name", "n_added", "n_changed", "n_after")
        changes.write.mode("overwrite").parquet(f"{store.root}/backfill/batch_id={batch}")
    fields = "batch_id bigint, table_name string, n_added bigint, n_changed bigint, n_after bigint"
    try:
        return spark.read.schema(fields).parquet(f"{store.root}/backfill").select("batch_id", "table_name", "n_added", "n_changed", "n_after")
    except AnalysisException:  # an empty record log
        return spark.createDataFrame([], fields)
