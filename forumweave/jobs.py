"""Registry of jobs that can be run by name. Each takes a SparkSession and a data directory."""

from forumweave.discovery import fields, reconcile, scans
from forumweave.graphs import expertise, links, subjects
from forumweave.history import authorship, changes, revisions
from forumweave.maintenance import (
    consolidate,
    exports,
    layout,
    refresh,
    remove,
    repair,
    sample,
    upsert,
)
from forumweave.models import (
    acceptance,
    answer_time,
    duplicates,
    segments,
    tag_rules,
    tagging,
    topics,
)
from forumweave.plans import append, delivery, derived, finalize, load, migrate, publish
from forumweave.quality import audits, dump_checks, integrity, profiles
from forumweave.reports import (
    accepted,
    activity,
    questions,
    reach,
    standing,
    tag_pairs,
    tags,
)
from forumweave.streaming import ingest, matching, totals

_JOBS = (
    fields.field_discovery,
    fields.approx_field_cardinality,
    fields.schema_drift,
    reconcile.derive_warehouse_schema,
    reconcile.reconciled_read,
    scans.xml_row_scan,
    scans.xml_archive_scan,
    scans.xml_malformed_input,
    audits.post_counter_audit,
    audits.time_order_audit,
    audits.misdirected_links_audit,
    dump_checks.check_primary_key,
    dump_checks.check_not_null,
    dump_checks.check_value_domains,
    integrity.check_foreign_keys,
    profiles.column_profile,
    profiles.approx_hot_references,
    append.append_archives,
    finalize.finalize_warehouse,
    load.load_users,
    load.load_badges,
    load.load_posts,
    load.load_tags,
    load.load_post_links,
    load.load_post_history,
    load.load_comments,
    load.load_votes,
    load.load_rejects,
    migrate.migrate_archives,
    migrate.dump_to_tag_pair_report,
    derived.migrate_by_derived_schema,
    delivery.load_later_delivery,
    publish.database_append,
    publish.database_publish,
    consolidate.question_tag_bridge,
    consolidate.merge_tag_catalogs,
    consolidate.cross_archive_accounts,
    consolidate.key_map_scan,
    exports.export_archive_xml,
    exports.question_thread_export,
    exports.question_thread_pages,
    layout.clustered_sink,
    refresh.refresh_archive,
    remove.remove_archive,
    repair.repair_reloaded_rows,
    repair.repair_dangling_references,
    sample.sample_threads,
    upsert.upsert_posts,
    accepted.lowest_scored_accepted_answers,
    accepted.lowest_scored_accepted_per_tag,
    accepted.outscored_accepted_answers,
    activity.active_users,
    activity.user_sessions,
    activity.cohort_retention,
    questions.popular_questions,
    questions.unanswered_backlog,
    questions.answer_survival_curve,
    reach.approx_distinct_responders,
    standing.response_by_reputation_band,
    standing.badge_statistics,
    standing.responder_standing_at_answer,
    tag_pairs.tag_pair_response_stats,
    tag_pairs.all_tag_pair_response_stats,
    tag_pairs.approx_tag_pair_percentiles,
    tags.tag_cooccurrence,
    tags.tag_statistics,
    tags.tag_experts,
    tags.monthly_tag_trends,
    authorship.surviving_text_authorship,
    changes.post_change_diff,
    revisions.post_revision_periods,
    revisions.posts_as_of,
    revisions.comments_by_revision,
    revisions.retag_flows,
    expertise.user_expertise_rank,
    links.duplicate_clusters,
    links.canonical_questions,
    links.post_link_rank,
    subjects.tag_communities,
    acceptance.accepted_answer_model,
    answer_time.answer_time_regression,
    duplicates.duplicate_target_suggestions,
    segments.user_segments,
    tag_rules.tag_association_rules,
    tagging.tag_suggestions,
    tagging.responder_tag_recommendations,
    topics.question_topics,
    ingest.stream_dump_ingest,
    ingest.stream_vote_load,
    ingest.stream_post_upsert,
    ingest.stream_comment_dedup,
    matching.stream_accepted_answer_times,
    matching.stream_unanswered_alerts,
    matching.stream_pending_references,
    totals.stream_post_scores,
    totals.stream_daily_activity,
    totals.stream_trending_tags,
    totals.stream_edit_bursts,
)
JOBS = {job.__name__: job for job in _JOBS}

_STREAMS = (
    ingest.DumpIngest,
    ingest.VoteLoad,
    ingest.PostUpsert,
    ingest.CommentDedup,
    matching.AcceptedAnswerTimes,
    matching.UnansweredAlerts,
    matching.PendingReferences,
    totals.PostScores,
    totals.DailyActivity,
    totals.TrendingTags,
    totals.EditBursts,
)
STREAMS = {job.__name__: job for job in _STREAMS}
