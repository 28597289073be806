"""Explicit schemas for the input tables. Schema inference is never used."""

TABLE_SCHEMAS = {
    "dialogue": (
        "line_id bigint, raw_character_text string, spoken_words string, received_at timestamp"
    ),
    "dialogue_csv": "record_id bigint, file_name string, record_text string",
    "lexicon": "word string, valence int",
    "lexicon_lines": "line_no bigint, line_text string",
    "stop_words": "word string",
    "labelled_lines": (
        "sentence_id bigint, spoken_words string, sent_binary string, sent_multi string"
    ),
    "encoded_lines": (
        "encoded_id bigint, spoken_words string, sent_binary string, sent_multi string, "
        "sentence_embeddings array<struct<"
        "annotator_type: string, begin_at: int, end_at: int, embeddings: array<float>>>"
    ),
    "scoring_requests": (
        "request_id bigint, spoken_words string, model_name string, "
        "requested_at timestamp, received_at timestamp"
    ),
    "model_vectors": "model_name string, token string, embedding array<float>",
    "model_classes": (
        "model_name string, class_index int, class_label string, "
        "intercept double, weights array<double>"
    ),
    "holdout_predictions": (
        "prediction_id bigint, run_name string, true_label string, predicted_label string, "
        "probability array<double>"
    ),
    "transformer_files": "file_name string, content binary",
}
