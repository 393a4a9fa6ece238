"""Declared schemas of the raw tables, as Spark DDL.

Every reader applies one of these instead of inferring, so a file with a
drifting schema fails at the scan rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

MESH = (
    "struct<meshlets: array<struct<vertices: array<array<float>>, "
    "triangles: array<array<int>>>>>"
)

SCHEMAS = {
    "interactions": (
        "interaction_id string, user_id string, item_id string, session_id string, "
        "action string, rating int, event_time bigint"
    ),
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "movies": "movie_id bigint, title string, genres string",
    "assets": (
        "id string, display_name string, slug string, genre string, created_at timestamp, "
        "description string, jsonld_metadata string, scene_data string, scene_text string, "
        "node_types map<string,int>, script_languages map<string,int>, shaders array<string>, "
        "structural_embedding array<float>, text_embedding array<float>, "
        "image_embedding array<float>, mesh_embedding array<float>, audio_embedding array<float>, "
        f"mesh_input {MESH}"
    ),
    "app_users": (
        "id string, username string, created_at timestamp, godot_version string, "
        "gpu_vendor string, os_family string, behavior_embedding array<float>, "
        "session_patterns string"
    ),
    "sessions": (
        "id string, user_id string, start_time timestamp, duration_s bigint, "
        "modified_assets array<string>"
    ),
    "session_items": "session_id string, item_id string, event_order int, ts timestamp",
    "session_assets": "session_id string, asset_id string, usage_count int, node_paths string",
    "pipelines": "pipelineid string, retriever_strategy string, ranker_strategy string",
    "rec_requests": (
        "request_id bigint, endpoint string, pipelineid string, userid string, itemid string, "
        "k int, retriever_strategy string, ranker_strategy string, exploration_factor double, "
        "promoted_items array<string>, excluded_items array<string>, detailed_output boolean, "
        "time_period int, requested_at timestamp"
    ),
    "contributions": (
        "user_uuid string, item_uuid string, session_uuid string, path string, time timestamp"
    ),
}

# Declared widths of the asset and user vectors.
VECTOR_WIDTHS = {
    "structural_embedding": 64,
    "text_embedding": 384,
    "image_embedding": 512,
    "mesh_embedding": 256,
    "audio_embedding": 128,
    "behavior_embedding": 256,
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])
