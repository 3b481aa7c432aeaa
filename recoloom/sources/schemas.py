"""Explicit schemas for the input tables, which avoid the extra pass needed for schema inference."""

SCHEMAS = {
    "products": (
        "product_id string, product_name string, category string, brand string, price double, "
        "rating double, num_reviews int, description string, in_stock boolean"
    ),
    "users": (
        "user_id string, age int, gender string, city string, signup_date date, preferred_brands string, "
        "spending_power string, avg_purchase_value double, total_purchases int"
    ),
    "interactions": (
        "user_id string, product_id string, interaction_type string, rating int, event_ts timestamp, "
        "product_price double, product_category string"
    ),
    "interaction_drops": "line_id bigint, drop_date date, file_name string, raw_line string",
    "api_requests": "call_id bigint, event_ts timestamp, endpoint string, payload string",
    "live_calls": "call_id bigint, event_ts timestamp, endpoint string, payload string",
    "call_feedback": (
        "feedback_id bigint, call_id bigint, feedback_ts timestamp, response_time_ms double, success boolean, "
        "user_action string, conversion_value double, accuracy_score double"
    ),
    "experiments": (
        "experiment_id string, experiment_name string, cf_traffic double, cb_traffic double, "
        "hybrid_traffic double, start_ts timestamp, end_ts timestamp, success_metrics array<string>, "
        "min_sample_size int, confidence_level double"
    ),
    "experiment_events": (
        "request_id string, experiment_id string, event_ts timestamp, user_id string, model_name string, "
        "response_time_ms double, recommendations array<struct<product_id: string, score: double>>"
    ),
    "experiment_actions": (
        "action_id bigint, experiment_id string, request_id string, action_ts timestamp, "
        "user_action string, clicked_items array<string>, conversion_value double"
    ),
    "request_log": (
        "log_id bigint, event_ts timestamp, model_name string, response_time_ms double, success boolean, "
        "user_action string, conversion_value double, accuracy_score double"
    ),
    "alert_rules": (
        "metric string, warning_threshold double, critical_threshold double, window_minutes int, min_samples int"
    ),
    "retraining_jobs": "job_id string, model_name string, start_ts timestamp, job_status string",
    "stop_words": "word string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
