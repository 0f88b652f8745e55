"""Catalogue of the named jobs and queries: name -> function(spark, base_dir).

Used by the command line (``python -m keyledger``) to run a job by name over
a folder of landed logs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keyledger.plans import abbreviations as ab
from keyledger.plans import greetings as gr
from keyledger.plans import order_json as oj
from keyledger.plans import order_queries as oq
from keyledger.plans import order_windows as ow
from keyledger.plans import orders as od
from keyledger.plans import retail as rt
from keyledger.plans import words as wd
from keyledger.streaming import jobs as sj
from keyledger.streaming import revised_jobs as rj


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        # retail jobs
        "retail_store_totals_job": rt.retail_store_totals_job,
        "retail_store_keyed_job": rt.retail_store_keyed_job,
        "retail_query_service_job": rt.retail_query_service_job,
        "retail_service_windows_job": rt.retail_service_windows_job,
        "retail_store_window_revenue": rt.retail_store_window_revenue,
        "retail_london_windows_job": sj.retail_london_windows_job,
        "retail_channels_job": rj.retail_channels_job,
        # orders
        "orders_event_time": od.orders_event_time,
        "orders_over_ten": od.orders_over_ten,
        "orders_branch_by_type": od.orders_branch_by_type,
        "orders_revenue_routes": od.orders_revenue_routes,
        "orders_count": od.orders_count,
        "orders_revenue": od.orders_revenue,
        "orders_revenue_changelog": od.orders_revenue_changelog,
        "orders_revenue_current": od.orders_revenue_current,
        "orders_flow_metrics": od.orders_flow_metrics,
        "store_snapshot": od.store_snapshot,
        "orders_count_with_store": od.orders_count_with_store,
        "orders_revenue_with_store": od.orders_revenue_with_store,
        "orders_revenue_with_store_left": od.orders_revenue_with_store_left,
        # order windows
        "orders_late_report": ow.orders_late_report,
        "orders_late_causes": ow.orders_late_causes,
        "orders_window_count": ow.orders_window_count,
        "orders_window_revenue": ow.orders_window_revenue,
        "orders_window_count_final": ow.orders_window_count_final,
        "orders_hopping_window_totals": ow.orders_hopping_window_totals,
        "orders_sliding_window_totals": ow.orders_sliding_window_totals,
        "orders_window_bounds_local": ow.orders_window_bounds_local,
        "orders_window_count_with_store": ow.orders_window_count_with_store,
        "orders_window_revenue_with_store": ow.orders_window_revenue_with_store,
        # read queries
        "query_window_count_by_type": oq.query_window_count_by_type,
        "query_window_count_all": oq.query_window_count_all,
        "query_window_count_range": oq.query_window_count_range,
        "query_window_revenue_by_type": oq.query_window_revenue_by_type,
        "query_window_backward": oq.query_window_backward,
        "query_count_by_type": oq.query_count_by_type,
        "query_count_by_location": oq.query_count_by_location,
        "query_count_all": oq.query_count_all,
        "query_revenue_by_type": oq.query_revenue_by_type,
        "query_revenue_by_location": oq.query_revenue_by_location,
        "query_revenue_all": oq.query_revenue_all,
        # JSON orders
        "order_json_decode": oj.order_json_decode,
        "order_json_encode": oj.order_json_encode,
        "order_json_skip_summary": oj.order_json_skip_summary,
        "order_json_error_budget": oj.order_json_error_budget,
        "order_json_dead_letter": oj.order_json_dead_letter,
        "order_json_ingest_job": oj.order_json_ingest_job,
        "orders_trace_lines": oj.orders_trace_lines,
        # greetings
        "greetings_uppercase_job": gr.greetings_uppercase_job,
        "greetings_suffix_job": sj.greetings_suffix_job,
        "greetings_sink_size_guard": gr.greetings_sink_size_guard,
        "greetings_sink_rejects": gr.greetings_sink_rejects,
        "greetings_merge_topics": gr.greetings_merge_topics,
        "greetings_min_length": gr.greetings_min_length,
        "greetings_drop_saturday": gr.greetings_drop_saturday,
        "greetings_drop_nulls": gr.greetings_drop_nulls,
        "greetings_key_upper_suffix": gr.greetings_key_upper_suffix,
        "greetings_message_upper": gr.greetings_message_upper,
        "greetings_words": gr.greetings_words,
        "greetings_chars_by_upper_key": gr.greetings_chars_by_upper_key,
        "greetings_message_chars": gr.greetings_message_chars,
        # words
        "words_table_job": wd.words_table_job,
        "words_snapshot": wd.words_snapshot,
        "words_filter_snapshot": wd.words_filter_snapshot,
        "words_table_upper_changelog": wd.words_table_upper_changelog,
        "words_rekey_first_letter": wd.words_rekey_first_letter,
        "words_count_by_key": wd.words_count_by_key,
        "words_count_by_value": wd.words_count_by_value,
        "words_reduce_concat": wd.words_reduce_concat,
        "words_aggregate_list": wd.words_aggregate_list,
        "words_aggregate_set": wd.words_aggregate_set,
        "words_running_count": wd.words_running_count,
        "words_tumbling_counts": wd.words_tumbling_counts,
        "words_hopping_counts": wd.words_hopping_counts,
        "words_sliding_counts": wd.words_sliding_counts,
        # abbreviation joins
        "abbrev_asof_join_inner": ab.abbrev_asof_join_inner,
        "abbrev_asof_join_left": ab.abbrev_asof_join_left,
        "abbrev_lookup_join_inner": ab.abbrev_lookup_join_inner,
        "abbrev_lookup_join_left": ab.abbrev_lookup_join_left,
        "abbrev_table_join_inner": ab.abbrev_table_join_inner,
        "abbrev_table_join_left": ab.abbrev_table_join_left,
        "abbrev_table_join_outer": ab.abbrev_table_join_outer,
        "abbrev_table_join_changelog": ab.abbrev_table_join_changelog,
        "abbrev_interval_join_inner": ab.abbrev_interval_join_inner,
        "abbrev_interval_join_left": ab.abbrev_interval_join_left,
        "abbrev_interval_join_outer": ab.abbrev_interval_join_outer,
        "abbrev_interval_join_grace": ab.abbrev_interval_join_grace,
        # streaming jobs (run to the end of the input, then read their results)
        "orders_stream_totals": sj.orders_stream_totals,
        "orders_stream_window_counts": sj.orders_stream_window_counts,
        "orders_stream_late_drops": sj.orders_stream_late_drops,
        "order_json_stream_ingest": sj.order_json_stream_ingest,
        "order_json_stream_dead_letters": sj.order_json_stream_dead_letters,
        "greetings_stream_transform": sj.greetings_stream_transform,
        "words_stream_latest": sj.words_stream_latest,
        "words_stream_window_counts": sj.words_stream_window_counts,
        "abbrev_stream_interval_join": sj.abbrev_stream_interval_join,
        "abbrev_stream_asof_join": sj.abbrev_stream_asof_join,
        "abbrev_stream_outer_join": rj.abbrev_stream_outer_join,
        "abbrev_stream_table_join": rj.abbrev_stream_table_join,
        "words_stream_sliding_counts": rj.words_stream_sliding_counts,
        "words_aggregates_job": rj.words_aggregates_job,
    }
