"""Filter URLs by host and path against allowlists and blocklists of any size, without a shuffle.

An entry is a host and a path prefix. It matches that host and its subdomains if the URL's path starts with the prefix.
Entries are stored in a sorted digest array, and each URL is checked by looking up its few candidate keys.
"""

import string
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewlake.llm.digest_array import NOT_FOUND, DigestArray, build_digest_array
from dewlake.llm.frames import (
    map_text_batches,
    materialize_with_cleanup,
    sanitize_utf8,
    with_struct_fields,
)

ALLOW, BLOCK = "allow", "block"

_VERDICTS = [ALLOW, BLOCK]
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Key suffix marking a host that has path entries. It cannot occur in a host or path.
_HAS_PATHS_MARKER = "?"


@dataclass(frozen=True)
class UrlList:
    """Indexed URL entries. The maximum host length and distinct path lengths are used to prune lookups."""

    entries: DigestArray
    host_bytes: int
    path_bytes: list[int]

    def longest_fits(self, hosts: pa.Array, paths: pa.Array) -> tuple[list, list]:
        """Return the longest matching entry and its verdict for each URL. Ties go to the longer host."""
        hosts, paths = (
            column.cast(pa.large_binary()).to_pylist() for column in (hosts, paths)
        )
        domains = [
            (row, domain)
            for row, host in enumerate(hosts)
            for domain in self._domains(host)
        ]
        path_markers = self.entries.look_up(
            [domain + _HAS_PATHS_MARKER.encode() for _, domain in domains]
        )
        candidates = [
            (row, domain + paths[row][:prefix_length])
            for (row, domain), marker in zip(domains, path_markers.tolist())
            for prefix_length in ([0] if marker == NOT_FOUND else self.path_bytes)
            if prefix_length <= len(paths[row])
        ]
        matches = [None] * len(hosts)
        verdicts = [None] * len(hosts)
        for (row, key), flag in zip(
            candidates, self.entries.look_up([key for _, key in candidates]).tolist()
        ):
            if flag != NOT_FOUND and len(key.decode()) > len(matches[row] or ""):
                matches[row], verdicts[row] = key.decode(), _VERDICTS[flag]
        return matches, verdicts

    def _domains(self, host: bytes) -> list[bytes]:
        """Return the host and its parent domains, longest first."""
        labels = host[-self.host_bytes - 1 :].split(b".")
        return [b".".join(labels[start:]) for start in range(len(labels))]


def build_url_list(entries: DataFrame, **storage_options: int) -> UrlList:
    """Index entries with a `host`, an optional `path` (default: any) and an optional `verdict` (default: `block`).

    Entries without a host are ignored. Any verdict other than `allow` blocks, as do conflicting verdicts for the same
    entry. `storage_options` is forwarded to `build_digest_array`.
    """
    optional_columns = {
        name: F.col(name) if name in entries.columns else F.lit(None)
        for name in ("path", "verdict")
    }
    path = F.regexp_replace(
        F.coalesce(optional_columns["path"].cast("string"), F.lit("")),
        r"\A(?=[^/])",
        "/",
    )
    is_blocked = ~optional_columns["verdict"].eqNullSafe(ALLOW)
    normalized_df = entries.select(
        _ascii_lower(F.col("host")).alias("host"),
        path.alias("path"),
        is_blocked.cast("int").alias("flag"),
    )
    normalized_df = normalized_df.filter(F.col("host") != "")
    max_host_length, path_lengths = normalized_df.agg(
        F.max(F.octet_length("host")), F.collect_set(F.octet_length("path"))
    ).first()
    marker_key = F.when(F.col("path") != "", F.concat("host", F.lit(_HAS_PATHS_MARKER)))
    keys_df = normalized_df.select(
        F.explode(F.array(F.concat("host", "path"), marker_key)).alias("key"), "flag"
    ).dropna()
    deduplicated_df = materialize_with_cleanup(
        keys_df.groupBy("key").agg(F.max("flag").alias("flag"))
    )
    return UrlList(
        build_digest_array(deduplicated_df, **storage_options),
        max_host_length or 0,
        sorted(path_lengths),
    )


def classify_urls(pages: DataFrame, blocklist: UrlList, rules: UrlList) -> DataFrame:
    """Add the `host` and `path` parsed from `url`, the matching `rule` and `listed` entries, and the `verdict`.

    Rules take precedence over the blocklist, and the default verdict is `allow`. The host runs from the first `://` to
    `/`, `?` or `#` and is ASCII-lowercased; the path continues to `?` or `#`. If the URL is null or has no `://`, both
    are empty and nothing matches. Rules are matched against this host as is. For the blocklist, the user info, port
    and trailing dot are stripped so that they cannot be used to bypass it.
    """
    host, path = (
        F.regexp_extract(
            F.coalesce(sanitize_utf8("url"), F.lit("")), _HOST_AND_PATH_PATTERN, group
        )
        for group in (1, 2)
    )
    normalized_host = F.regexp_replace(
        F.substring_index("host", "@", -1), r"\.?(?::[0-9]*+)?\z", ""
    )

    def classify_batch(
        paths: pa.Array, hosts: pa.Array, normalized_hosts: pa.Array
    ) -> tuple:
        (rule_matches, rule_verdicts), (list_matches, list_verdicts) = (
            rules.longest_fits(hosts, paths),
            blocklist.longest_fits(normalized_hosts, paths),
        )
        return (
            rule_matches,
            [
                rule_verdict or list_verdict or ALLOW
                for rule_verdict, list_verdict in zip(rule_verdicts, list_verdicts)
            ],
            list_matches,
        )

    classification = map_text_batches(
        classify_batch,
        "rule string, verdict string, listed string",
        "host",
        normalized_host,
        text="path",
    )
    return with_struct_fields(
        pages.withColumns({"host": _ascii_lower(host), "path": path}), classification
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
