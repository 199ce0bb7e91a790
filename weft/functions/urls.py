"""Link resolution (RFC 3986, section 5) as column expressions.

Scheme in lower case, other parts as written; dot segments go, the query stays as it is, and
characters that a host, path or fragment may not hold are percent-encoded as UTF-8. Links with
control characters, a bad ``%`` escape in path or fragment, or no valid host give null, and so do
links that lead elsewhere than to http or https.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme, authority, path, query and fragment (RFC 3986, appendix B), the last four with their delimiters.
_PARTS = r"(?s)^(?:([A-Za-z][A-Za-z0-9+.-]*):)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?$"
_AUTHORITY = r"^//([^@]*@)?(\[[^\]]*\]|[^\s:@\[\]\\^`{|}]+)(:[0-9]*)?$"
_BAD_ESCAPE = r"%(?![0-9A-Fa-f]{2})"
_DOT_SEGMENT = r"/\.\.?(/|$)"
# Characters that stay as they are: unreserved and reserved ones, and the escapes already there.
_KEPT = r"A-Za-z0-9\-._~:/?#\[\]@!$&'()*+,;=%"


def url_parts(url: Column) -> Column:
    """A struct of ``scheme, authority, path, query, fragment``; parts that are missing are ''."""
    names = ["scheme", "authority", "path", "query", "fragment"]
    return F.struct(*(F.regexp_extract(url, _PARTS, i + 1).alias(name) for i, name in enumerate(names)))


def host(parts: Column) -> Column:
    """The host of a URL, with its port if it names one."""
    return F.regexp_replace(parts["authority"], "^//([^@]*@)?", "")


def _encoded(part: Column) -> Column:
    runs = F.regexp_extract_all(part, F.lit(f"[{_KEPT}]+|[^{_KEPT}]+"), F.lit(0))
    encode = lambda run: F.when(run.rlike(f"^[{_KEPT}]"), run).otherwise(
        F.regexp_replace(F.hex(F.encode(run, "UTF-8")), "(..)", "%$1"))
    return F.when(part.rlike(f"[^{_KEPT}]"), F.array_join(F.transform(runs, encode), "")).otherwise(part)


def _without_dot_segments(path: Column) -> Column:
    """``/a/./b/../c`` as ``/a/c``; a path that ends in a dot segment ends in a slash."""
    segments = F.split(F.substring(path, 2, 2**31 - 1), "/")
    step = lambda kept, segment: (
        F.when(segment == ".", kept)
        .when(segment == "..", F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(0))))
        .otherwise(F.concat(kept, F.array(segment))))
    kept = F.aggregate(segments, F.array().cast("array<string>"), step)
    end = F.when(path.rlike(r"/\.\.?$"), F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
    resolved = F.concat(F.lit("/"), F.array_join(F.concat(kept, end), "/"))
    return F.when(path.rlike(_DOT_SEGMENT), resolved).otherwise(path)


def _target(ref: Column, base: Column) -> Column:
    """The parts of a reference seen from a page (RFC 3986, section 5.2.2)."""
    own_host = (ref["scheme"] != "") | (ref["authority"] != "")
    own_path = own_host | ref["path"].startswith("/")
    folder = F.when(base["path"] == "", "/").otherwise(F.regexp_extract(base["path"], "(?s)^.*/", 0))
    return F.struct(
        F.lower(F.when(ref["scheme"] != "", ref["scheme"]).otherwise(base["scheme"])).alias("scheme"),
        F.when(own_host, ref["authority"]).otherwise(base["authority"]).alias("authority"),
        F.when(own_path, ref["path"]).when(ref["path"] == "", base["path"])
        .otherwise(F.concat(folder, ref["path"])).alias("path"),
        F.when(own_path | (ref["path"] != "") | (ref["query"] != ""), ref["query"])
        .otherwise(base["query"]).alias("query"),
        F.when(ref["fragment"] == "#", "").otherwise(ref["fragment"]).alias("fragment"),
        # without a scheme, the first segment of a path may not hold a colon
        ((ref["scheme"] == "") & (ref["authority"] == "") & ref["path"].rlike("^[^/]*:")).alias("unclear"),
    )


def resolve_links(refs: Column, base: Column) -> Column:
    """The absolute http(s) URL of each reference in an array, null where there is none.

    ``base`` holds the ``url_parts`` of the page; make it a column first, as each reference reads it.
    """
    parts = F.transform(refs, lambda ref: F.when(~ref.rlike(r"[\x00-\x1F\x7F]"), url_parts(ref)))
    targets = F.transform(parts, lambda ref: F.when(ref.isNotNull(), _target(ref, base)))
    fits = lambda t: (t["scheme"].isin("http", "https") & t["authority"].rlike(_AUTHORITY) & ~t["unclear"]
                      & ~t["path"].rlike(_BAD_ESCAPE) & ~t["fragment"].rlike(_BAD_ESCAPE))
    return F.transform(targets, lambda t: F.when(fits(t), F.concat(
        t["scheme"], F.lit(":"), _encoded(t["authority"]), _encoded(_without_dot_segments(t["path"])), t["query"],
        _encoded(t["fragment"]))))
