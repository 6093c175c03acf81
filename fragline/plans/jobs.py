"""Named jobs over a folder of tables.

Each job takes a SparkSession and the folder that holds the tables
(``stat_messages``, ``stat_lines``, ``profile_store``, ``events``, each
``<name>.parquet``) and returns a DataFrame.  Jobs compose the operators;
they hold no logic of their own beyond choosing inputs and parameters.

Streaming jobs run their stream until it has caught up with the input,
stop it, and return the table it wrote (read back lazily).  Their
checkpoints and sink tables live in a fresh folder under the session's
``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fragline.functions.text import float_text
from fragline.operators import analytics as A
from fragline.operators import audits as AU
from fragline.operators import encode as E
from fragline.operators import history as H
from fragline.operators import messages as M
from fragline.operators import profiles as P
from fragline.operators import records as R
from fragline.operators import versions as V
from fragline.operators.metrics import kd_ratio_guarded
from fragline.operators.reconciliation import export_differences
from fragline.operators.stamps import stamp_ingest, stamp_processing
from fragline.schemas import (COUNTERS, ENRICHED_COLUMNS, GUARDED_METRICS, MESSAGE_ID,
                              TOPIC_SCHEMA)
from fragline.sources import csv_exports as CSV
from fragline.sources.lookup_table import read_players, write_lookup_table
from fragline.sources.tables import read_table, spread, table_path
from fragline.sources.topic import publish, read_messages
from fragline.streaming import jobs as S
from fragline.streaming.live_dashboard import LiveDashboard
from fragline.streaming.sinks import (AVAILABLE_NOW, TEN_SECONDS, BatchTable, await_finished,
                                      new_work_dir, run_until_caught_up)

# Players looked up by the lookup job: the hot player, a name and its other-case twin, a miss.
LOOKUP_NAMES = ("vantablack#0000A", "Moonquill#00042", "moonquill#00042", "nobody#ZZZZZ")
LOOKUP_TIER = "Gold"


# ---- inputs -------------------------------------------------------------------------

def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_messages(spark, table_path(folder, "stat_messages"))


def message_stream(spark: SparkSession, folder: str, name: str = "stat_messages",
                   max_files_per_trigger: int = None) -> DataFrame:
    """The message table of ``folder``, one file or a folder of them, as a file stream.

    New files are new messages.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A file source takes a single file only as the match of a pattern, which may be a folder too.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "profile_store")


def stat_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "stat_lines"))


def events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "events")


# ---- profiles -----------------------------------------------------------------------

def merge_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Field-by-field merge of all valid messages into one profile per player."""
    return P.merge_profiles(R.message_records(messages(spark, folder), rounded=False),
                            round_after=True)


def latest_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's latest zero-safe enriched row, whole (NULL players form one group)."""
    enriched = S.enriched_records(messages(spark, folder))
    cols = [c for c in ENRICHED_COLUMNS if c != "processing_time"]
    return P.latest_rows(enriched, cols)


def current_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The stored profiles with every valid message merged in (batch form of the upsert)."""
    updates = P.merge_updates(R.message_records(messages(spark, folder), rounded=False),
                              round_after=True)
    return P.apply_updates(store(spark, folder), updates)


def player_alias_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The profile table with one profile per player instead of one per spelling of the name."""
    from fragline.operators.names import merge_aliases
    changes = V.message_changes(R.message_records(messages(spark, folder), rounded=False))
    return merge_aliases(changes.unionByName(V.stored_changes(store(spark, folder))))


def csv_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles built from the CSV exports alone, rows merged in export order."""
    rows = CSV.validated_rows(stat_lines(spark, folder))
    prof = P.merge_profiles(R.csv_records(rows, rounded=False), round_after=True)
    return prof.select("player", *COUNTERS, "tier", *GUARDED_METRICS)


def advertised_flow_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """CSV exports published as JSON messages, consumed in send order onto the stored profiles.

    The rows are published to a topic (here a file topic in the job's work
    folder) with their send order beside them, then consumed from the start
    of the topic by the consumer's own decode, cleaning and merge.
    """
    rows = CSV.validated_rows(stat_lines(spark, folder))
    stamp = F.unix_micros(F.current_timestamp()) / F.lit(1e6)
    values = E.csv_message_values(rows, stamp)
    topic_dir = new_work_dir(spark, "advertised_flow") + "/topic"
    (values.select(F.lit(None).cast("binary").alias("key"), "value",
                   F.lit("match-stats").alias("topic"),
                   R.export_order(F.col("file_name"), F.col("line_no")).alias("send_order"))
     .write.parquet(topic_dir))
    sent = spark.read.parquet(topic_dir)
    records = R.message_records(sent, order="send_order", rounded=False)
    return P.apply_updates(store(spark, folder), P.merge_updates(records, round_after=True))


def export_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Counters in which a player's newest export and the profile table of that day disagree."""
    return export_differences(R.csv_records(CSV.validated_rows(stat_lines(spark, folder)), rounded=False),
                              R.message_records(messages(spark, folder), rounded=False), store(spark, folder))


# ---- stored-table reports -----------------------------------------------------------

def total_players(spark, folder):
    return A.kpi_summary(store(spark, folder)).select("total_players")


def avg_kd(spark, folder):
    return A.kpi_summary(store(spark, folder)).select("avg_kd")


def avg_headshot(spark, folder):
    return A.kpi_summary(store(spark, folder)).select("avg_headshot")


def top_kd(spark, folder):
    return A.kpi_summary(store(spark, folder)).select("top_kd")


def positive_kd_count(spark, folder):
    return A.kpi_summary(store(spark, folder)).select("positive_kd_count")


def kpi_summary(spark, folder):
    return A.kpi_summary(store(spark, folder))


def kd_histogram(spark, folder):
    return A.kd_histogram(store(spark, folder), bins=30)


def tier_comparison(spark, folder):
    return A.tier_comparison(store(spark, folder))


def metric_correlations(spark, folder):
    """How the stored metrics move together, for all pairs of them."""
    return A.metric_correlations(store(spark, folder))


def positive_kd(spark, folder):
    return A.positive_kd(store(spark, folder))


def select_available(spark, folder):
    return A.select_available(store(spark, folder))


def top_by_kd(spark, folder):
    return A.top_by_kd(store(spark, folder))


def top_by_headshot(spark, folder):
    return A.top_by_headshot(store(spark, folder))


def top_by_impact(spark, folder):
    return A.top_by_impact(store(spark, folder))


def top_by_kills(spark, folder):
    return A.top_by_kills(store(spark, folder))


def player_table(spark, folder):
    return A.player_table(store(spark, folder))


def most_recent(spark, folder):
    return A.most_recent(store(spark, folder))


def accuracy_vs_kd(spark, folder):
    return A.scatter_points(store(spark, folder), "headshot_percentage")


def damage_vs_kd(spark, folder):
    return A.scatter_points(store(spark, folder), "damage_per_kill")


def format_metrics(spark, folder):
    return A.format_metrics(store(spark, folder))


def lookup_players(spark, folder):
    return A.lookup_players(store(spark, folder), LOOKUP_NAMES)


def clustered_lookup(spark, folder):
    """The same players from a copy of the profiles that is laid out for lookups."""
    path = new_work_dir(spark, "clustered_lookup")
    profiles = store(spark, folder)
    write_lookup_table(profiles, path)
    return A.lookup_players(read_players(spark, path, LOOKUP_NAMES, profiles.schema), LOOKUP_NAMES)


def players_in_tier(spark, folder):
    return A.players_in_tier(store(spark, folder), LOOKUP_TIER)


def duplicate_players(spark, folder):
    return A.duplicate_players(store(spark, folder))


def stale_profile_metrics(spark, folder):
    return A.stale_metrics(store(spark, folder))


def encode_json(spark, folder):
    s = store(spark, folder)
    return s.select("player", "created_at", E.encode_stat_row(s).alias("value"))


def dashboard_refresh(spark, folder):
    """Every dashboard panel over the stored profiles, one row per panel row as JSON."""
    panels = A.dashboard(store(spark, folder))
    out = None
    for name, df in panels.items():
        rows = df.select(F.lit(name).alias("panel"), F.to_json(F.struct(*df.columns)).alias("row"))
        out = rows if out is None else out.unionByName(rows)
    return out


# ---- reports over freshly merged profiles -------------------------------------------

def current_kpis(spark, folder):
    return A.kpi_summary(current_profiles(spark, folder))


def current_leaderboards(spark, folder):
    return A.leaderboards(current_profiles(spark, folder))


def current_tier_comparison(spark, folder):
    return A.tier_comparison(current_profiles(spark, folder))


def tier_standings(spark, folder):
    """Every player's rank within their tier, over the profile table the consumer leaves."""
    return A.tier_standings(consumer_profile_upsert(spark, folder))


def kpi_history(spark, folder):
    """The headline KPIs day by day, over the profile table as it stood each evening."""
    records = R.message_records(H.dated(messages(spark, folder)), order="place", rounded=False)
    path = new_work_dir(spark, "kpi_history") + "/changes"
    H.metric_changes(records).write.parquet(path)
    return H.kpi_history(spark.read.parquet(path), store(spark, folder))


def match_history(spark, folder):
    """What each player added per day, written to a match history table."""
    path = new_work_dir(spark, "match_history") + "/history"
    H.match_history(messages(spark, folder), store(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def monthly_standings(spark, folder):
    """Every player's rank of each month, by what they did in it, from a table of monthly metrics."""
    path = new_work_dir(spark, "monthly_standings") + "/metrics"
    H.monthly_metrics(match_history(spark, folder)).write.parquet(path)
    return H.monthly_standings(spark.read.parquet(path))


def tier_history(spark, folder):
    """Every player's promotions and demotions."""
    return H.tier_history(messages(spark, folder), store(spark, folder))


def tier_percentile_trend(spark, folder):
    """How metrics spread within each tier over the last 30 days, day by day, from a table of daily summaries."""
    records = R.message_records(H.dated(messages(spark, folder)), order="place", rounded=False)
    path = new_work_dir(spark, "tier_percentile_trend") + "/summaries"
    H.daily_summaries(records).write.parquet(path)
    return H.percentile_trend(spark.read.parquet(path))


def metric_outliers(spark, folder):
    """Profiles whose metrics lie far outside their tier, over the profile table the consumer leaves."""
    return A.metric_outliers(consumer_profile_upsert(spark, folder))


def dashboard_csv_export(spark, folder):
    """The profile table as the one CSV file that the dashboard loads, read back."""
    path = new_work_dir(spark, "dashboard_csv_export") + "/profiles.csv"
    CSV.write_snapshot(consumer_profile_upsert(spark, folder), path)
    return CSV.read_written(spark, path)


# ---- per-message metrics ------------------------------------------------------------

def _valid_records(spark, folder):
    return R.message_records(messages(spark, folder), keep_identity=True)


def _per_message(spark, folder, metric):
    recs = _valid_records(spark, folder)
    return M.one_per_message(recs.select(*MESSAGE_ID, "player", metric))


def kd_ratio_guarded_job(spark, folder):
    return _per_message(spark, folder, "kd_ratio")


def headshot_percentage_guarded_job(spark, folder):
    return _per_message(spark, folder, "headshot_percentage")


def damage_per_kill_guarded_job(spark, folder):
    return _per_message(spark, folder, "damage_per_kill")


def survival_rate_guarded_job(spark, folder):
    return _per_message(spark, folder, "survival_rate")


def impact_score_guarded_job(spark, folder):
    return _per_message(spark, folder, "impact_score")


def _zero_safe(spark, folder, metric):
    enriched = S.enriched_records(messages(spark, folder))
    return M.one_per_message(enriched.select(*MESSAGE_ID, "player", metric))


def kd_ratio_zero_safe_job(spark, folder):
    return _zero_safe(spark, folder, "kd_ratio")


def damage_per_kill_zero_safe_job(spark, folder):
    return _zero_safe(spark, folder, "damage_per_kill")


def headshot_percentage_zero_safe_job(spark, folder):
    return _zero_safe(spark, folder, "headshot_percentage")


def guarded_vs_zero_safe_kd(spark, folder):
    return AU.guarded_vs_zero_safe_kd(messages(spark, folder))


def audit_lines(spark, folder):
    """The consumer's processing log line per valid message."""
    recs = M.one_per_message(_valid_records(spark, folder).select(
        *MESSAGE_ID, "player", "kd_ratio", "headshot_percentage", "impact_score"))

    def num(c):
        return float_text(F.col(c))

    line = F.concat(
        F.lit("Processed: "), F.col("player"), F.lit(" - K/D: "),
        F.coalesce(num("kd_ratio"), F.lit("N/A")),
        F.when(F.col("headshot_percentage").isNotNull(),
               F.concat(F.lit(" | HS%: "), num("headshot_percentage"))).otherwise(F.lit("")),
        F.when(F.col("impact_score").isNotNull(),
               F.concat(F.lit(" | Impact: "), num("impact_score"))).otherwise(F.lit("")))
    return recs.select(*MESSAGE_ID, "player", line.alias("line"))


# ---- decodes ------------------------------------------------------------------------

def decode_typed(spark, folder):
    decoded = M.with_document(messages(spark, folder))
    return M.one_per_message(decoded.select(*MESSAGE_ID, *M.typed_columns()))


def decode_dynamic(spark, folder):
    valid = M.valid_messages(messages(spark, folder))
    fields = valid.select(*MESSAGE_ID, "player", M.member_texts().alias("fields"))
    out = fields.withColumn("extra", M.extra_members(F.col("fields")))
    return M.one_per_message(out)


def clean_numeric(spark, folder):
    valid = M.valid_messages(messages(spark, folder))
    return M.one_per_message(valid.select(*MESSAGE_ID, "player", *M.clean_counters()))


def processing_stamp(spark, folder):
    decoded = M.with_document(messages(spark, folder))
    typed = M.one_per_message(decoded.select(*MESSAGE_ID, M.typed_member("player").alias("player")))
    return stamp_processing(typed)


def project_output(spark, folder):
    enriched = S.enriched_records(messages(spark, folder))
    return M.one_per_message(enriched).select(*ENRICHED_COLUMNS)


def typed_vs_dynamic_losses(spark, folder):
    return AU.typed_vs_dynamic_losses(messages(spark, folder))


def rejected_reason_counts(spark, folder):
    return AU.rejected_reason_counts(messages(spark, folder))


def cleaning_audit(spark, folder):
    return AU.cleaning_audit(messages(spark, folder))


def extra_field_counts(spark, folder):
    return AU.extra_field_counts(messages(spark, folder))


def late_message_report(spark, folder):
    """Per player and day, how many valid messages arrived with a sender time lagging the broker."""
    return AU.late_messages(messages(spark, folder))


def player_name_variants(spark, folder):
    """Names of the message log that differ only by case, spaces, invisible characters or form."""
    from fragline.operators.names import name_variants
    valid = M.valid_messages(messages(spark, folder)).select("player")
    stored = store(spark, folder).select("player")
    return name_variants(valid.unionByName(stored))


# ---- CSV exports --------------------------------------------------------------------

def csv_ingest_validated(spark, folder):
    """The data rows of the exports; lines of another width go to a table of rejected lines."""
    lines = stat_lines(spark, folder)
    CSV.rejected_lines(lines).write.parquet(new_work_dir(spark, "csv_ingest_validated") + "/rejected")
    return CSV.validated_rows(lines)


def csv_rejected_lines(spark, folder):
    return CSV.rejected_lines(stat_lines(spark, folder))


def raw_csv_kpis(spark, folder):
    return A.kpi_summary(CSV.validated_rows(stat_lines(spark, folder)))


def ingest_stamp(spark, folder):
    rows = CSV.validated_rows(stat_lines(spark, folder)).select("line_id", "player")
    return stamp_ingest(rows)


def csv_to_topic(spark, folder):
    """Publish one JSON stats message per CSV data row to a topic; return what was sent."""
    rows = CSV.validated_rows(stat_lines(spark, folder))
    stamp = F.unix_micros(F.current_timestamp()) / F.lit(1e6)
    values = E.csv_message_values(rows, stamp)
    topic_dir = new_work_dir(spark, "csv_to_topic") + "/topic"
    published = values.select("line_id", F.lit(None).cast("binary").alias("key"), "value")
    publish(published, path=topic_dir, keep=("line_id",))
    return spark.read.parquet(topic_dir).select("line_id", "value")


# ---- stand-in records from the shared events table -----------------------------------

def events_player_records(spark, folder):
    return R.event_records(events(spark, folder)).select(
        "seq", "player", "tier", *COUNTERS, "timestamp")


def entry_top_kd_events(spark, folder):
    """The five best players by current K/D among the events stand-in records."""
    recs = R.event_records(events(spark, folder))
    recs = recs.withColumn("kd_ratio", kd_ratio_guarded(F.col("kills"), F.col("deaths")))
    seq = F.col("seq")
    per_player = recs.groupBy("player").agg(
        F.max_by("kills", F.when(F.col("kills").isNotNull(), seq)).alias("kills"),
        F.max_by("deaths", F.when(F.col("deaths").isNotNull(), seq)).alias("deaths"),
        F.max_by("kd_ratio", F.when(F.col("kd_ratio").isNotNull(), seq)).alias("kd_ratio"),
        F.min(seq).alias("first_seq"))
    ranked = A.top_by(per_player, "kd_ratio", ("player", "kd_ratio", "kills", "deaths"), 5,
                      tie_columns=("first_seq",))
    return ranked


# ---- streaming ----------------------------------------------------------------------

def stream_profiles(spark, folder):
    """Field-merged profiles kept current by a stream over the message table."""
    work = new_work_dir(spark, "stream_profiles")
    q = S.start_profile_stream(message_stream(spark, folder), f"{work}/profiles",
                               f"{work}/checkpoint", trigger=AVAILABLE_NOW)
    await_finished(q)
    return S.read_profiles(spark, f"{work}/profiles")


def consumer_profile_upsert(spark, folder):
    """The profile table after the consumer has read the whole topic; rejected messages go to a table of their own."""
    work = new_work_dir(spark, "consumer_profile_upsert")
    await_finished(S.start_profile_stream(message_stream(spark, folder), f"{work}/profiles", f"{work}/checkpoint",
                                          store=store(spark, folder), rejected_path=f"{work}/rejected"))
    return S.read_profiles(spark, f"{work}/profiles")


def message_quarantine(spark, folder):
    """The messages that the consumer rejected while it built profiles from the others."""
    work = new_work_dir(spark, "message_quarantine")
    await_finished(S.start_profile_stream(message_stream(spark, folder), f"{work}/profiles", f"{work}/checkpoint",
                                          rejected_path=f"{work}/rejected"))
    return S.read_once_per_message(spark, f"{work}/rejected", list(MESSAGE_ID) + ["reason", "value"],
                                   S.REJECTED_SCHEMA)


def live_dashboard(spark, folder):
    """The dashboard table that a stream brought up to date after every micro-batch."""
    work = new_work_dir(spark, "live_dashboard")
    dashboard = LiveDashboard(f"{work}/dashboard")
    await_finished(S.start_profile_stream(message_stream(spark, folder), f"{work}/profiles", f"{work}/checkpoint",
                                          store=store(spark, folder), then=dashboard.update))
    return dashboard.read(spark)


def quarantine_repair(spark, folder):
    """What became of each message that the consumer rejected, once it is repaired where possible."""
    work = new_work_dir(spark, "quarantine_repair")
    await_finished(S.start_profile_stream(message_stream(spark, folder), f"{work}/profiles", f"{work}/checkpoint",
                                          store=store(spark, folder), rejected_path=f"{work}/rejected"))
    S.repair_rejected(spark, f"{work}/profiles", f"{work}/rejected", f"{work}/repaired")
    return spark.read.parquet(f"{work}/repaired")


def topic_read_decode(spark, folder):
    work = new_work_dir(spark, "topic_read_decode")
    q = S.start_topic_decode_stream(message_stream(spark, folder), f"{work}/decoded",
                                    f"{work}/checkpoint", trigger=AVAILABLE_NOW)
    await_finished(q)
    return S.read_once_per_message(spark, f"{work}/decoded",
                                   list(MESSAGE_ID) + ["broker_time", "key_text", "value_text"])


def stream_enrich(spark, folder):
    work = new_work_dir(spark, "stream_enrich")
    q = S.start_enrich_stream(message_stream(spark, folder), f"{work}/enriched",
                              f"{work}/checkpoint", trigger=TEN_SECONDS, log_path=f"{work}/log")
    run_until_caught_up(q)
    return S.read_enriched(spark, f"{work}/enriched")


def batch_counts(spark, folder):
    """Records per non-empty micro-batch of the enrichment stream."""
    work = new_work_dir(spark, "batch_counts")
    q = S.start_enrich_stream(message_stream(spark, folder), f"{work}/enriched",
                              f"{work}/checkpoint", trigger=TEN_SECONDS, log_path=f"{work}/log")
    run_until_caught_up(q)
    return BatchTable(f"{work}/log").read(spark, S.LOG_SCHEMA).select("batch", "n")


def typed_stream_latest(spark, folder):
    work = new_work_dir(spark, "typed_stream_latest")
    q = S.start_typed_latest_stream(message_stream(spark, folder), f"{work}/latest",
                                    f"{work}/checkpoint", trigger=TEN_SECONDS)
    run_until_caught_up(q)
    return S.read_typed_latest(spark, f"{work}/latest")
