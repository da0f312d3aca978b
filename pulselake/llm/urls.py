"""Column expressions for parsing URLs. All components are empty for a null URL or one without `://`."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulselake.llm.frames import null_to_empty

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def extract_host(url: Column | str) -> Column:
    """Extract the text between the first `://` and the next `/`, `?` or `#`, lowercasing ASCII letters only."""
    return F.translate(
        F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def path(url: Column | str) -> Column:
    return F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def query(url: Column | str) -> Column:
    return F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 3)


def reverse_host(host: Column) -> Column:
    """`www.News.example.org:80` as `org,example,news`, so that a domain and its subdomains sort together."""
    normalized_host = F.regexp_replace(
        F.lower(F.substring_index(host, "@", -1)), r"^www\d*\.|:\d*$", ""
    )
    return F.array_join(F.reverse(F.split(normalized_host, r"\.")), ",")


def surt_key(url: Column | str) -> Column:
    """Build a single-line SURT key such as `org,example)/path?a=1&b=2`: no scheme or fragment, parameters sorted."""
    sorted_query = F.nullif(
        F.array_join(F.sort_array(F.split(query(url), "&")), "&"), F.lit("")
    )
    resource = F.concat(
        reverse_host(extract_host(url)),
        F.lit(")"),
        F.coalesce(F.nullif(path(url), F.lit("")), F.lit("/")),
    )
    return F.regexp_replace(
        F.concat_ws("?", resource, sorted_query), r"[\x00-\x20]", "%20"
    )
