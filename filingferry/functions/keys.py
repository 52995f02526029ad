"""Column expressions for object keys, file names and URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from filingferry.functions.text import decode_latin1

MAX_SEGMENT_BYTES = 255

# Match scheme and host with a regex: parse_url fails on spaces and other unescaped characters.
_URL_PATH_PATTERN = r"\A(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)"


def last_segment(path: Column) -> Column:
    """Return the substring after the last slash, or the whole path if it has none."""
    return F.substring_index(path, "/", -1)


def url_key(url: Column) -> Column:
    """Return a URL's last path segment up to the first ``;``, without decoding. May be empty."""
    return F.substring_index(
        last_segment(F.regexp_extract(url, _URL_PATH_PATTERN, 1)), ";", 1
    )


def prefixed_key(prefix: Column | str | None, key: Column) -> Column:
    """Join a prefix and a key with one slash. A null or empty prefix is ignored."""
    prefix = F.lit(prefix).cast("string")
    folder = F.when(
        prefix != "", F.concat(F.rtrim(prefix, F.lit("/")), F.lit("/"))
    ).otherwise("")
    return F.concat(folder, key)


def is_safe_key(key: Column) -> Column:
    """Check that a key is safe from path traversal and portable across file systems.

    It must not contain NUL, and no segment may be empty, ``.``, ``..`` or over 255 bytes.
    """
    wrapped = F.concat(F.lit("/"), key, F.lit("/"))
    is_long = F.octet_length(key) > MAX_SEGMENT_BYTES
    has_long_segment = is_long & decode_latin1(wrapped).rlike(
        f"/[^/]{{{MAX_SEGMENT_BYTES + 1}}}"
    )
    violations = [
        wrapped.contains(substring) for substring in ("//", "/./", "/../", "\0")
    ]
    return ~F.greatest(*violations, has_long_segment)


def _form_decode(text: Column) -> Column:
    """Percent-decode with ``+`` as a space, preserving any ``%`` not followed by two hex digits."""
    return F.url_decode(F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25"))


def _extract_path_parameter(url: Column) -> Column:
    query = F.regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)
    return F.regexp_extract(query, r"(?:\A|&)path=([^&]+)", 1)


def link_name(url: Column) -> Column:
    """Extract the file name from a download URL's ``path`` parameter; empty if there is none.

    The service double-encodes the name: once in the path and again in the query string.
    """
    name = last_segment(_form_decode(_extract_path_parameter(url)))
    return _form_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def fallback_filename(dataset: Column) -> Column:
    """Build the default file name for a dataset, used when no other name is available."""
    return F.concat(dataset, F.lit(".download"))


def dataset_filename(url: Column, dataset: Column) -> Column:
    """Return the file name from the download URL, falling back to the dataset's default."""
    return F.coalesce(F.nullif(link_name(url), F.lit("")), fallback_filename(dataset))


def strip_url_credentials(url: Column) -> Column:
    """Sanitize a URL for storage by removing user info and all query parameters except ``path``."""
    base_url = F.regexp_replace(
        F.regexp_extract(url, r"\A[^?#]*", 0), "(?<=://)[^/]*@", ""
    )
    return F.concat_ws(
        "?path=", base_url, F.nullif(_extract_path_parameter(url), F.lit(""))
    )


def dataset_locator(title: Column) -> Column:
    """Build a dataset's endpoint path from its percent-encoded title."""
    encoded = F.url_encode(title)
    # Spark's url_encode uses form encoding, so convert the result to path encoding.
    for form_token, path_token in (
        ("+", "%20"),
        ("*", "%2A"),
        ("%2F", "/"),
        ("%7E", "~"),
    ):
        encoded = F.replace(encoded, F.lit(form_token), F.lit(path_token))
    return F.concat(F.lit("dataset/"), encoded)


def extract_etag_md5(etag: Column) -> Column:
    """Extract the MD5 digest from an ETag; null for non-MD5 ETags, e.g. from multipart uploads."""
    digest = F.replace(etag, F.lit('"'))
    return F.when(digest.rlike(r"\A[0-9A-Fa-f]{32}\z"), F.lower(digest))
