"""Employee and department change logs replayed together as one stream.

Both logs are sources of one query, each with its rows in a column of its own.
Each micro-batch

1. applies the last change per id, if it is newer than what was applied before,
   to the employee and department mirrors,
2. rewrites the ``sys_emp_dept`` rows of every affected employee: those that
   changed, and those whose department code belongs to a department that was
   inserted, renamed, moved or deleted, and
3. rewrites the headcount rows of every affected department code, deleting codes
   that no employee holds any more.

Every target is keyed by batch id, so a replay after a restart is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.text import code_label
from tidemill.sinks.upsert import KeyedChanges
from tidemill.sources import cdc
from tidemill.streaming.cdc import LatestChanges, current_rows, placed_changes

EMP_SCHEMA = "id bigint, emp_code int, emp_name string, dept_code int"
DEPT_SCHEMA = "id bigint, dept_code int, dept_name string"
DENORM_SCHEMA = "id bigint, emp_code int, emp_name string, dept string"
HEADCOUNT_SCHEMA = "dept_code int, headcount bigint, dept_names string"


def _touched_codes(changes: DataFrame) -> DataFrame:
    """Department codes of the rows before and after a batch's changes."""
    return (changes.select(F.explode(F.array("old.dept_code", "new.dept_code")).alias("dept_code"))
            .filter(F.col("dept_code").isNotNull()).distinct())


def denormalized_rows(emps: DataFrame, depts: DataFrame) -> DataFrame:
    labels = (depts.filter(F.col("dept_code").isNotNull()).groupBy("dept_code")
              .agg(F.min_by(code_label("dept_code", "dept_name"), "id").alias("dept")))
    return (emps.join(labels, "dept_code", "left")
            .select("id", "emp_code", "emp_name",
                    F.coalesce("dept", F.lit("null-null")).alias("dept")))


def headcount_rows(emps: DataFrame, depts: DataFrame) -> DataFrame:
    counts = (emps.filter(F.col("dept_code").isNotNull()).groupBy("dept_code")
              .agg(F.count(F.lit(1)).alias("headcount")))
    names = (depts.filter(F.col("dept_name").isNotNull()).groupBy("dept_code")
             .agg(F.array_join(F.array_sort(F.collect_set("dept_name")), ",").alias("dept_names")))
    return counts.join(names, "dept_code", "left")


def start_staff_jobs(spark: SparkSession, staff_dir: str, dept_dir: str, target_root: str,
                     checkpoint_dir: str, available_now: bool = True,
                     max_files_per_trigger: int | None = None):
    """Start the combined employee/department stream; returns the ``StreamingQuery``."""
    emp_env = cdc.of_table(cdc.read_envelope_stream(spark, staff_dir, cdc.EMPLOYEE_DDL,
                                                    max_files_per_trigger), "hr_core", "emp")
    dept_env = cdc.of_table(cdc.read_envelope_stream(spark, dept_dir, cdc.DEPARTMENT_DDL,
                                                     max_files_per_trigger), "hr_core", "dept")
    logs = {"emp": placed_changes(emp_env), "dept": placed_changes(dept_env)}
    emp_log, dept_log = (log.withColumnRenamed("row", name).withColumn("log", F.lit(name)) for name, log in logs.items())
    both = emp_log.unionByName(dept_log, allowMissingColumns=True)
    emp_records = LatestChanges(spark, f"{checkpoint_dir}/emp", cdc.EMPLOYEE_DDL)
    dept_records = LatestChanges(spark, f"{checkpoint_dir}/dept", cdc.DEPARTMENT_DDL)
    emp_mirror = KeyedChanges(spark, f"{target_root}/emp", EMP_SCHEMA, ["id"])
    dept_mirror = KeyedChanges(spark, f"{target_root}/dept", DEPT_SCHEMA, ["id"])
    denorm = KeyedChanges(spark, f"{target_root}/sys_emp_dept", DENORM_SCHEMA, ["id"])
    heads = KeyedChanges(spark, f"{target_root}/dept_headcount", HEADCOUNT_SCHEMA, ["dept_code"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        emp_changes, dept_changes = (
            records.apply(batch.filter(F.col("log") == name).withColumnRenamed(name, "row"), batch_id)
            for name, records in (("emp", emp_records), ("dept", dept_records)))
        emp_mirror.write(current_rows(emp_changes, cdc.EMPLOYEE_DDL), batch_id)
        dept_mirror.write(current_rows(dept_changes, cdc.DEPARTMENT_DDL), batch_id)
        emps, depts = (mirror.read(before=batch_id + 1) for mirror in (emp_mirror, dept_mirror))
        dept_codes = _touched_codes(dept_changes)
        codes = dept_codes.unionByName(_touched_codes(emp_changes)).distinct()
        affected = (emp_changes.select(F.col("key").alias("id")).unionByName(
            emps.join(dept_codes, "dept_code").select("id")).distinct())
        rows = denormalized_rows(emps.join(affected, "id", "left_semi"), depts)
        gone = affected.join(emps, "id", "left_anti")
        denorm.write(rows.withColumn("_delete", F.lit(False)).unionByName(
            gone.withColumn("_delete", F.lit(True)), allowMissingColumns=True), batch_id)
        counts = headcount_rows(emps.join(codes, "dept_code", "left_semi"), depts)
        emptied = codes.join(counts, "dept_code", "left_anti")
        heads.write(counts.withColumn("_delete", F.lit(False)).unionByName(
            emptied.withColumn("_delete", F.lit(True)), allowMissingColumns=True), batch_id)

    writer = (both.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="5 seconds")
    return writer.start()


def read_target(spark: SparkSession, target_root: str, name: str) -> DataFrame:
    schema = {"emp": EMP_SCHEMA, "dept": DEPT_SCHEMA, "sys_emp_dept": DENORM_SCHEMA,
              "dept_headcount": HEADCOUNT_SCHEMA}[name]
    key = "dept_code" if name == "dept_headcount" else "id"
    return KeyedChanges(spark, f"{target_root}/{name}", schema, [key]).read()


def start_enrich_with_departments(spark: SparkSession, staff_dir: str, target_root: str,
                                  sink_dir: str, checkpoint_dir: str,
                                  available_now: bool = True):
    """Enrich each employee change with the department names in force when its batch runs.

    The department mirror kept by ``start_staff_jobs`` at ``target_root`` is the
    control state: every micro-batch reads its current rows, reduces them to one
    name per code and joins them.  Output rows:
    ``msg_offset, id, dept_code, dept_name, batch_id``.
    """
    emp_env = cdc.of_table(cdc.read_envelope_stream(spark, staff_dir, cdc.EMPLOYEE_DDL),
                           "hr_core", "emp")
    changes = emp_env.filter(F.col("after").isNotNull()).select(
        "msg_offset", F.col("after.id").alias("id"), F.col("after.dept_code").alias("dept_code"))
    depts = KeyedChanges(spark, f"{target_root}/dept", DEPT_SCHEMA, ["id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        names = (depts.read().filter(F.col("dept_code").isNotNull()).groupBy("dept_code")
                 .agg(F.min_by("dept_name", "id").alias("dept_name")))
        (batch.join(names, "dept_code", "left")
         .select("msg_offset", "id", "dept_code", "dept_name")
         # a folder per batch, so that a replayed batch replaces itself
         .write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id}"))

    writer = (changes.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="5 seconds")
    return writer.start()
