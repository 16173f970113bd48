"""Named batch jobs, and a command line to run one over a folder of topic dumps.

    python -m fleetscope.jobs list
    python -m fleetscope.jobs explain current_containers --source /data/dumps
    python -m fleetscope.jobs run image_name_counts --source /data/dumps --output /data/out/image_counts
    python -m fleetscope.jobs tables --source /data/dumps --tables /data/tables --batch-id 7
    python -m fleetscope.jobs quarantine --source /data/dumps --output /data/quarantine
    python -m fleetscope.jobs publish mounts --source /data/dumps --target /data/topics/mounts
    python -m fleetscope.jobs compact --tables /data/tables --target /data/tables-2
    python -m fleetscope.jobs stream container_table --landing /landing/container_snapshots \
        --output /data/tables/container_details --checkpoint /chk/container_table [--once]

``explain`` prints a job's formatted physical plan (scans, pushed filters,
exchanges, join strategies) without running it. ``run`` writes the job's result to ``--output`` (Parquet by default; the
folder must not exist yet). ``tables`` upserts the container, network and mount
tables from the snapshot dumps as one batch. ``quarantine`` writes every
rejected value and element, with its raw text, to ``snapshots/`` and
``records/`` under ``--output``. ``publish`` appends (key, value) pairs to a folder, or to a Kafka
topic if ``--topic`` names one (``--target`` then names the servers). ``compact`` writes each table's
content as a new table of one batch under ``--target``. ``stream`` starts a streaming job
over a folder where topic record files land (``--once`` processes what is
there and stops; otherwise it keeps running).
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetscope.plans import audits, containers, history, images, ingest, insights, networks, publish, records, tables, volumes

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # container snapshots
    "container_details": containers.container_details,
    "container_details_wire": containers.container_details_wire,
    "container_mounts": containers.container_mounts,
    "container_ports": containers.container_ports,
    "container_networks": containers.container_networks,
    "container_labels": containers.container_labels,
    "image_name_counts": containers.image_name_counts,
    "image_id_counts": containers.image_id_counts,
    "image_id_name_pairs": containers.image_id_name_pairs,
    "images_per_host": containers.images_per_host,
    "hosts_per_image": containers.hosts_per_image,
    "approx_containers_per_image": containers.approx_containers_per_image,
    "container_sightings": containers.container_sightings,
    "latest_container_states": containers.latest_container_states,
    "latest_containers_per_image": containers.latest_containers_per_image,
    "current_containers": containers.current_containers,
    "current_mounts": containers.current_mounts,
    "removed_containers": containers.removed_containers,
    "snapshots_per_host": containers.snapshots_per_host,
    # network and volume snapshots
    "network_details": networks.network_details,
    "network_details_wire": networks.network_details_wire,
    "network_attachments": networks.network_attachments,
    "network_subnets": networks.network_subnets,
    "network_options": networks.network_options,
    "volume_details": volumes.volume_details,
    "latest_volumes": volumes.latest_volumes,
    # container records
    "container_image": records.container_image,
    "container_image_id": records.container_image_id,
    "record_image_counts": records.record_image_counts,
    "record_image_id_counts": records.record_image_id_counts,
    "record_mounts": records.record_mounts,
    "record_rejects": records.record_rejects,
    "decode_containers": records.decode_containers,
    # image observations
    "count_by_image": images.count_by_image,
    "publish_image_counts": images.publish_image_counts,
    "image_count_changelog": images.image_count_changelog,
    "top_images": images.top_images,
    "split_key": images.split_key,
    "approx_hosts_per_image": images.approx_hosts_per_image,
    # all dumps
    "ingest_topics": ingest.ingest_topics,
    "snapshot_rejects": ingest.snapshot_rejects,
    "host_inventory": ingest.host_inventory,
    # tables
    "container_table": tables.container_table,
    "network_table": tables.network_table,
    "mount_table": tables.mount_table,
    "table_definitions": tables.table_definitions,
    # combined inventory questions
    "volumes_in_use": insights.volumes_in_use,
    "container_image_changes": insights.container_image_changes,
    "exposed_ports": insights.exposed_ports,
    "reachable_containers": insights.reachable_containers,
    "container_state_changes": insights.container_state_changes,
    # history, audits and records for others
    "container_history": history.container_history,
    "image_running_hours": history.image_running_hours,
    "fleet_size_by_day": history.fleet_size_by_day,
    "image_event_context": history.image_event_context,
    "topic_audit": audits.topic_audit,
    "network_endpoint_audit": audits.network_endpoint_audit,
    "feed_reconciliation": audits.feed_reconciliation,
    "field_audit": audits.field_audit,
    "container_mounts_wire": records.container_mounts_wire,
    "container_table_publish": publish.container_table_publish,
}


def _stream_starters() -> dict:
    """Streaming jobs by name; each takes (records, output, checkpoint, options)."""
    from fleetscope.streaming import deliveries
    from fleetscope.streaming import jobs as s
    from fleetscope.streaming import publishing as p

    return {
        "container_details": lambda r, o, c, kw: s.start_container_details(r, f"{o}/records", f"{o}/rejects", c, **kw),
        "network_details": lambda r, o, c, kw: s.start_network_details(r, f"{o}/records", f"{o}/rejects", c, **kw),
        "volume_details": lambda r, o, c, kw: s.start_volume_details(r, f"{o}/records", f"{o}/rejects", c, **kw),
        "container_image": lambda r, o, c, kw: s.start_container_image(r, o, c, **kw),
        "container_image_id": lambda r, o, c, kw: s.start_container_image_id(r, o, c, **kw),
        "image_counts": lambda r, o, c, kw: s.start_image_event_counts(r, o, c, **kw),
        "image_name_counts": lambda r, o, c, kw: s.start_snapshot_image_counts(r, "image", o, c, **kw),
        "image_id_counts": lambda r, o, c, kw: s.start_snapshot_image_counts(r, "image_id", o, c, **kw),
        "container_table": lambda r, o, c, kw: s.start_container_table(r, o, c, **kw),
        "network_table": lambda r, o, c, kw: s.start_network_table(r, o, c, **kw),
        "land_records": lambda r, o, c, kw: deliveries.start_landing(r, o, c, **kw),
        "publish_containers": lambda r, o, c, kw: p.publish_containers(r, o, c, **kw),
        "publish_networks": lambda r, o, c, kw: p.publish_networks(r, o, c, **kw),
        "publish_volumes": lambda r, o, c, kw: p.publish_volumes(r, o, c, **kw),
        "publish_mounts": lambda r, o, c, kw: p.publish_mounts(r, o, c, **kw),
        "publish_images": lambda r, o, c, kw: p.publish_images(r, o, c, **kw),
        "publish_image_ids": lambda r, o, c, kw: p.publish_image_ids(r, o, c, **kw),
        "mount_table": lambda r, o, c, kw: s.start_mount_table(r, o, c, rejects_dir=f"{o.rstrip('/')}-rejects", **kw),
    }


STREAMS = [
    "container_details",
    "container_image",
    "container_image_id",
    "container_table",
    "image_counts",
    "image_id_counts",
    "image_name_counts",
    "land_records",
    "mount_table",
    "network_details",
    "network_table",
    "publish_containers",
    "publish_image_ids",
    "publish_images",
    "publish_mounts",
    "publish_networks",
    "publish_volumes",
    "volume_details",
]


def run_stream(
    spark: SparkSession,
    name: str,
    landing: str,
    output: str,
    checkpoint: str,
    once: bool = False,
):
    """Start streaming job ``name`` over topic record files landing in ``landing``.

    With ``once`` it processes what has landed and stops; otherwise it runs a
    micro-batch every 30 seconds. ``publish_mounts`` reads the folder that
    ``publish_containers`` writes. Returns the ``StreamingQuery``.
    """
    from fleetscope.sources.topics import read_topic_stream
    from fleetscope.streaming.publishing import subscribe

    read = subscribe if name == "publish_mounts" else read_topic_stream
    options = {
        "trigger": {"availableNow": True} if once else {"processingTime": "30 seconds"},
    }
    return _stream_starters()[name](read(spark, landing), output, checkpoint, options)


def run(spark: SparkSession, name: str, source_dir: str, output: str, fmt: str = "parquet") -> None:
    """Run job ``name`` over the dumps in ``source_dir`` and write its result to ``output``.

    ``output`` must not exist yet: a job never replaces or deletes existing files.
    """
    JOBS[name](spark, source_dir).write.format(fmt).save(output)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetscope.jobs", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list job names")
    p_run = sub.add_parser("run", help="run one batch job")
    p_run.add_argument("job", choices=sorted(JOBS))
    p_run.add_argument("--source", required=True, help="folder holding the topic dumps")
    p_run.add_argument("--output", required=True, help="folder to write the result to")
    p_run.add_argument("--format", default="parquet")
    p_tab = sub.add_parser("tables", help="upsert the inventory tables as one batch")
    p_tab.add_argument("--source", required=True)
    p_tab.add_argument("--tables", required=True, help="folder holding the table folders")
    p_tab.add_argument("--batch-id", type=int, required=True)
    p_q = sub.add_parser("quarantine", help="write rejected values and elements with their raw text")
    p_q.add_argument("--source", required=True)
    p_q.add_argument("--output", required=True)
    p_p = sub.add_parser("publish", help="append keyed records to a folder or topic")
    p_p.add_argument("records", choices=sorted(publish.PUBLISHED))
    p_p.add_argument("--source", required=True)
    p_p.add_argument("--target", required=True)
    p_p.add_argument("--topic")
    p_c = sub.add_parser("compact", help="write each inventory table's content as a new table of one batch")
    p_c.add_argument("--tables", required=True)
    p_c.add_argument("--target", required=True, help="folder for the new tables")
    p_e = sub.add_parser("explain", help="print a batch job's physical plan")
    p_e.add_argument("job", choices=sorted(JOBS))
    p_e.add_argument("--source", required=True)
    p_s = sub.add_parser("stream", help="start a streaming job over landing record files")
    p_s.add_argument("job", choices=STREAMS)
    p_s.add_argument("--landing", required=True, help="folder where topic record files land")
    p_s.add_argument("--output", required=True)
    p_s.add_argument("--checkpoint", required=True)
    p_s.add_argument("--once", action="store_true", help="process what has landed, then stop")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return

    from fleetscope.session import build_session

    spark = build_session("fleetscope-" + args.command)
    if args.command == "run":
        run(spark, args.job, args.source, args.output, args.format)
    elif args.command == "explain":
        JOBS[args.job](spark, args.source).explain("formatted")
    elif args.command == "stream":
        query = run_stream(spark, args.job, args.landing, args.output, args.checkpoint, args.once)
        query.awaitTermination()
    elif args.command == "quarantine":
        base = args.output.rstrip("/")
        ingest.quarantine_snapshots(spark, args.source, f"{base}/snapshots")
        records.quarantine_records(spark, args.source, f"{base}/records")
    elif args.command == "publish":
        publish.publish(spark, args.records, args.source, args.target, args.topic)
    elif args.command == "compact":
        for spec in tables.TABLES:
            tables.compact_table(spark, spec, f"{args.tables.rstrip('/')}/{spec.name}", f"{args.target.rstrip('/')}/{spec.name}")
    else:
        tables.maintain_tables(spark, args.source, args.tables, args.batch_id)


if __name__ == "__main__":
    main()
