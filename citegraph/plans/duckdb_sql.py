"""The same results stated in DuckDB SQL, used to cross-check the Spark jobs.

Each constant is one query over the tables registered as views under their
own names (``papers``, ``train_pairs``, ``test_pairs``, ``citation_lines``,
``link_requests``). The SQL is written for small tables: it compares all
pairs directly where the Spark jobs prune candidates, so agreement checks
the pruning too.

Shared pieces:

* tokens: lower-case, split at each single white-space character, keep
  inner and leading empty tokens, drop trailing ones (``''`` gives ``['']``);
* terms: tokens that are not Spark's default English stop words;
* bucket: MurmurHash3 x86_32 with seed 42 over the token's UTF-8 bytes, read
  as a signed 32-bit integer, non-negative remainder by the bucket count
  (the hash ``HashingTF`` uses), in unsigned 64-bit arithmetic mod 2^32.
"""

from __future__ import annotations

# Spark MLlib's default English stop words (StopWordsRemover), in its order.
STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his himself "
    "she her hers herself it its itself they them their theirs themselves what which who whom "
    "this that these those am is are was were be been being have has had having do does did "
    "doing a an the and but if or because as until while of at by for with about against "
    "between into through during before after above below to from up down in out on off over "
    "under again further then once here there when where why how all any both each few more "
    "most other some such no nor not only own same so than too very s t can will just don "
    "should now i'll you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm "
    "you're he's she's it's we're they're i've we've you've they've isn't aren't wasn't weren't "
    "haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't shouldn't mustn't can't "
    "couldn't cannot could here's how's let's ought that's there's what's when's where's who's "
    "why's would"
).split()

_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in STOP_WORDS) + "]"
_M32 = "4294967296"


def _tokens(text: str) -> str:
    raw = f"string_split_regex(lower(coalesce({text}, '')), '[ \\t\\n\\r\\f\\v]')"
    last = f"list_max(list_transform({raw}, lambda t, i: CASE WHEN t <> '' THEN i END))"
    return f"(CASE WHEN coalesce({text}, '') = '' THEN [''] ELSE list_slice({raw}, 1, coalesce({last}, 0)) END)"


def _terms(tokens: str) -> str:
    return f"list_filter({tokens}, lambda t: NOT list_contains({_STOP_LIST}, lower(t)))"


def _rotl(x: str, r: int) -> str:
    return f"((({x}) << {r}) | (({x}) >> {32 - r})) % {_M32}"


def _mix(k: str) -> str:
    return f"(({_rotl(f'(({k}) * 3432918353) % {_M32}', 15)}) * 461845907) % {_M32}"


def _byte(hx: str, pos: str) -> str:
    # One byte of the hex string, ``pos`` counting bytes from 0.
    return f"('0x' || substr({hx}, 2 * ({pos}) + 1, 2))::UBIGINT"


def _word(hx: str, first: str) -> str:
    # Four bytes from ``first`` read little-endian.
    return (f"({_byte(hx, first)} | ({_byte(hx, f'{first} + 1')} << 8) | "
            f"({_byte(hx, f'{first} + 2')} << 16) | ({_byte(hx, f'{first} + 3')} << 24))")


# token -> bucket for every distinct token of a relation ``tok(token)``.
# Columns are built step by step, each referring to the previous one.
def _bucket_table(source: str, buckets: int) -> str:
    body = f"(({_rotl('xor(h, ' + _mix('k') + ')', 13)}) * 5 + 3864292196) % {_M32}"
    return f"""
    SELECT token, bucket FROM (
      SELECT token, h5 AS h,
        (CASE WHEN h5 >= 2147483648 THEN h5::BIGINT - 4294967296 ELSE h5::BIGINT END) AS signed_h,
        ((signed_h % {buckets}) + {buckets}) % {buckets} AS bucket
      FROM (
        SELECT token, hx, len, nblocks, tail,
          list_reduce(list_transform(range(nblocks), lambda i: {_word('hx', '4 * i')}),
                      lambda h, k: {body}, 42::UBIGINT) AS h0,
          CASE tail
            WHEN 0 THEN 0::UBIGINT
            WHEN 1 THEN {_byte('hx', '4 * nblocks')}
            WHEN 2 THEN {_byte('hx', '4 * nblocks')} | ({_byte('hx', '4 * nblocks + 1')} << 8)
            ELSE {_byte('hx', '4 * nblocks')} | ({_byte('hx', '4 * nblocks + 1')} << 8)
                 | ({_byte('hx', '4 * nblocks + 2')} << 16)
          END AS k1,
          xor(xor(h0, {_mix('k1')}), len::UBIGINT) AS h1,
          xor(h1, h1 >> 16) AS h2,
          xor((h2 * 2246822507) % {_M32}, ((h2 * 2246822507) % {_M32}) >> 13) AS h3,
          (h3 * 3266489909) % {_M32} AS h4,
          xor(h4, h4 >> 16) AS h5
        FROM (
          SELECT token, hex(encode(token)) AS hx, octet_length(encode(token)) AS len,
                 octet_length(encode(token)) // 4 AS nblocks, octet_length(encode(token)) % 4 AS tail
          FROM (SELECT DISTINCT token FROM {source})
        )
      )
    )"""


_PAPER_TEXT = f"""
  paper_text AS (
    SELECT paper_id,
      {_tokens('title')} AS title_tokens,
      {_tokens('abstract')} AS abstract_tokens
    FROM papers
  ),
  paper_lists AS (
    SELECT paper_id, title_tokens, {_terms('title_tokens')} AS title_terms,
           abstract_tokens, {_terms('abstract_tokens')} AS abstract_terms
    FROM paper_text
  )"""

# Every (paper, variant, token occurrence) with its variant's bucket count.
_VARIANT_TOKENS = """
  variant_tokens AS (
    SELECT paper_id, 'title' AS variant, 1000 AS buckets, unnest(title_terms) AS token FROM paper_lists
    UNION ALL
    SELECT paper_id, 'abstract', 1000, unnest(abstract_terms) FROM paper_lists
    UNION ALL
    SELECT paper_id, 'title_all_words', 1000, unnest(title_tokens) FROM paper_lists
    UNION ALL
    SELECT paper_id, 'abstract_10', 10, unnest(abstract_terms) FROM paper_lists
  ),
  tok AS (SELECT DISTINCT token FROM variant_tokens)"""

_BUCKETS = f"""
  bucket_1000 AS ({_bucket_table('tok', 1000)}),
  bucket_10 AS ({_bucket_table('tok', 10)}),
  tf AS (
    SELECT v.paper_id, v.variant, CASE WHEN v.buckets = 10 THEN b10.bucket ELSE b1000.bucket END AS bucket,
           count(*) AS tf
    FROM variant_tokens v
    JOIN bucket_1000 b1000 ON b1000.token = v.token
    JOIN bucket_10 b10 ON b10.token = v.token
    GROUP BY ALL
  ),
  n_papers AS (SELECT count(*) AS papers FROM papers),
  grid AS (
    SELECT variant, bucket FROM (VALUES ('title', 1000), ('abstract', 1000), ('title_all_words', 1000),
                                        ('abstract_10', 10)) AS v(variant, buckets),
         LATERAL (SELECT range AS bucket FROM range(buckets))
  ),
  doc_freq AS (SELECT variant, bucket, count(*) AS doc_freq FROM tf GROUP BY ALL),
  idf AS (
    SELECT g.variant, g.bucket::INTEGER AS bucket, n.papers, coalesce(d.doc_freq, 0) AS doc_freq,
           ln((n.papers + 1.0) / (coalesce(d.doc_freq, 0) + 1.0)) AS idf
    FROM grid g CROSS JOIN n_papers n LEFT JOIN doc_freq d USING (variant, bucket)
  ),
  weights AS (
    SELECT tf.paper_id, tf.variant, tf.bucket, tf.tf * idf.idf AS weight
    FROM tf JOIN idf USING (variant, bucket)
    WHERE tf.tf * idf.idf <> 0
  )"""

_TEXT_CTES = f"WITH {_PAPER_TEXT},{_VARIANT_TOKENS},{_BUCKETS}"

PAPER_TOKEN_LISTS = f"""
WITH {_PAPER_TEXT}
SELECT paper_id, title_tokens, title_terms, abstract_tokens, abstract_terms FROM paper_lists
"""

HASHED_TERM_COUNTS = f"""
{_TEXT_CTES}
SELECT paper_id, variant AS field, bucket::INTEGER AS bucket, tf::BIGINT AS tf
FROM tf WHERE variant IN ('title', 'abstract')
"""

IDF_WEIGHTS = f"""
{_TEXT_CTES}
SELECT variant, bucket, papers::BIGINT AS papers, doc_freq::BIGINT AS doc_freq, idf FROM idf
"""

PAPER_VECTORS = f"""
{_TEXT_CTES}
SELECT paper_id, variant AS field, bucket::INTEGER AS bucket, weight
FROM weights WHERE variant IN ('title', 'abstract')
"""

TITLE_VECTORS_ALL_WORDS = f"""
{_TEXT_CTES}
SELECT paper_id, bucket::INTEGER AS bucket, weight FROM weights WHERE variant = 'title_all_words'
"""

ABSTRACT_VECTORS_10_BUCKETS = f"""
{_TEXT_CTES}
SELECT paper_id, bucket::INTEGER AS bucket, weight FROM weights WHERE variant = 'abstract_10'
"""

NORMALIZED_PAPERS = """
SELECT paper_id, year, lower(title) AS title, lower(authors) AS authors, lower(journal) AS journal, abstract
FROM papers
"""

# Valid citation lines: trimmed of space, tab, CR and LF, split at tabs,
# fields trimmed of spaces, exactly two fields of ASCII digits.
_EDGE_LINES = """
  trimmed AS (
    SELECT line, regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS t FROM citation_lines
  ),
  fields AS (
    SELECT line, t, list_transform(string_split(t, chr(9)), lambda f: trim(f, ' ')) AS f FROM trimmed
    WHERE regexp_replace(line, '[ \\t\\n\\r\\f\\v]', '', 'g') <> '' AND NOT starts_with(t, '#')
  ),
  edge_lines AS (
    SELECT f[1] AS src, f[2] AS dst FROM fields
    WHERE len(f) = 2 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '[0-9]+')
  ),
  edges AS (SELECT src, dst, count(*) AS copies FROM edge_lines GROUP BY src, dst),
  linked AS (SELECT DISTINCT least(src, dst) AS lo, greatest(src, dst) AS hi FROM edges)"""

CITATION_EDGES = f"""
WITH {_EDGE_LINES}
SELECT src, dst, copies::BIGINT AS copies FROM edges
"""

LABELLED_TEST_PAIRS = f"""
WITH {_EDGE_LINES},
  pairs AS (SELECT DISTINCT src, dst FROM test_pairs)
SELECT p.src, p.dst, CASE WHEN l.lo IS NULL THEN 0 ELSE 1 END AS label
FROM pairs p LEFT JOIN linked l ON l.lo = least(p.src, p.dst) AND l.hi = greatest(p.src, p.dst)
"""

TRAINING_LABEL_DISAGREEMENTS = f"""
WITH {_EDGE_LINES},
  grouped AS (SELECT src, dst, label, count(*) AS rows FROM train_pairs GROUP BY src, dst, label),
  judged AS (
    SELECT g.src, g.dst, g.label, CASE WHEN l.lo IS NULL THEN 0 ELSE 1 END AS truth, g.rows
    FROM grouped g LEFT JOIN linked l ON l.lo = least(g.src, g.dst) AND l.hi = greatest(g.src, g.dst)
  )
SELECT src, dst, label, truth, rows::BIGINT AS rows FROM judged WHERE label <> truth
"""

PAIR_STATUS = """
WITH labels_per_pair AS (
    SELECT least(src, dst) AS lo, greatest(src, dst) AS hi, count(DISTINCT label) AS labels
    FROM train_pairs GROUP BY ALL
  ),
  pair_rows AS (
    SELECT 'train' AS pair_set, src, dst, label FROM train_pairs
    UNION ALL
    SELECT 'test', src, dst, NULL::INTEGER FROM test_pairs
  )
SELECT r.pair_set, r.src, r.dst, r.label,
  CASE
    WHEN r.src NOT IN (SELECT paper_id FROM papers) OR r.dst NOT IN (SELECT paper_id FROM papers)
      THEN 'unknown_paper'
    WHEN r.src = r.dst THEN 'self_pair'
    WHEN r.pair_set = 'train' AND lp.labels > 1 THEN 'conflict'
    ELSE 'ok'
  END AS status
FROM pair_rows r
LEFT JOIN labels_per_pair lp ON lp.lo = least(r.src, r.dst) AND lp.hi = greatest(r.src, r.dst)
"""

_AUTHOR_ENTRIES = """
  authors AS (
    SELECT paper_id, year,
      CASE
        WHEN authors IS NULL THEN NULL
        WHEN regexp_full_match(authors, ',+') THEN []::VARCHAR[]
        ELSE string_split(regexp_replace(authors, ',+$', ''), ',')
      END AS entries
    FROM papers
  )"""

AUTHOR_AND_YEAR_PAIR_FEATURES = f"""
WITH {_AUTHOR_ENTRIES}
SELECT t.src, t.dst, t.label,
  coalesce(list_sum(list_transform(a.entries, lambda x: len(list_filter(b.entries, lambda y: y = x)))), 0)::INTEGER
    AS shared_author_count,
  abs(a.year - b.year)::INTEGER AS year_gap
FROM train_pairs t JOIN authors a ON a.paper_id = t.src JOIN authors b ON b.paper_id = t.dst
"""

# Least-squared-error split of the distinct years into three runs.
_EXACT_ERAS = """
  year_hist AS (
    SELECT year, count(*)::DOUBLE AS n, sum(year)::DOUBLE AS s, sum(year::BIGINT * year)::DOUBLE AS ss
    FROM papers GROUP BY year
  ),
  year_cum AS (
    SELECT year, row_number() OVER (ORDER BY year) AS k,
           sum(n) OVER (ORDER BY year) AS cn, sum(s) OVER (ORDER BY year) AS cs,
           sum(ss) OVER (ORDER BY year) AS css
    FROM year_hist
  ),
  year_tot AS (
    SELECT (SELECT max(k) FROM year_cum) AS d, sum(n) AS tn, sum(s) AS ts, sum(ss) AS tss FROM year_hist
  ),
  year_splits AS (
    SELECT c1.k AS i, c2.k AS j, c1.year AS cut1, c2.year AS cut2,
      (c1.css - c1.cs * c1.cs / c1.cn)
      + ((c2.css - c1.css) - (c2.cs - c1.cs) * (c2.cs - c1.cs) / (c2.cn - c1.cn))
      + ((t.tss - c2.css) - (t.ts - c2.cs) * (t.ts - c2.cs) / (t.tn - c2.cn)) AS sse
    FROM year_cum c1 JOIN year_cum c2 ON c1.k < c2.k CROSS JOIN year_tot t
    WHERE c2.k < t.d
  ),
  best_split AS (SELECT cut1, cut2 FROM year_splits ORDER BY round(sse, 6), i, j LIMIT 1),
  year_era AS (
    SELECT h.year, CASE WHEN h.year <= b.cut1 THEN 0 WHEN h.year <= b.cut2 THEN 1 ELSE 2 END AS era, h.n, h.s
    FROM year_hist h CROSS JOIN best_split b
  ),
  era_centre AS (SELECT era, sum(s) / sum(n) AS centre FROM year_era GROUP BY era),
  paper_era AS (
    SELECT p.paper_id, p.year, e.era, c.centre
    FROM papers p JOIN year_era e USING (year) JOIN era_centre c USING (era)
  )"""

EXACT_YEAR_ERAS = f"""
WITH {_EXACT_ERAS}
SELECT paper_id, year, era::INTEGER AS era, centre FROM paper_era
"""

_SIMILAR_PAIRS = """
  title_sets AS (SELECT paper_id, bucket FROM weights WHERE variant = 'title_all_words'),
  set_sizes AS (SELECT paper_id, count(*) AS n FROM title_sets GROUP BY paper_id),
  set_overlaps AS (
    SELECT a.paper_id AS paper_a, b.paper_id AS paper_b, count(*) AS shared
    FROM title_sets a JOIN title_sets b ON a.bucket = b.bucket AND a.paper_id < b.paper_id
    GROUP BY ALL
  ),
  similar_pairs AS (
    SELECT o.paper_a, o.paper_b, o.shared, sa.n + sb.n - o.shared AS union_size,
           1.0 - o.shared::DOUBLE / (sa.n + sb.n - o.shared) AS jaccard_distance
    FROM set_overlaps o JOIN set_sizes sa ON sa.paper_id = o.paper_a JOIN set_sizes sb ON sb.paper_id = o.paper_b
    WHERE 10 * o.shared > 3 * (sa.n + sb.n - o.shared)
  )"""

SIMILAR_TITLE_PAIRS = f"""
{_TEXT_CTES},{_SIMILAR_PAIRS}
SELECT paper_a, paper_b, shared::INTEGER AS shared, union_size::INTEGER AS union_size, jaccard_distance
FROM similar_pairs
"""

_LINKS = """
  oriented AS (
    SELECT s.paper_a, s.paper_b, s.jaccard_distance, ea.year AS year_a, eb.year AS year_b,
           ea.era AS era_a, eb.era AS era_b
    FROM similar_pairs s JOIN paper_era ea ON ea.paper_id = s.paper_a JOIN paper_era eb ON eb.paper_id = s.paper_b
  ),
  links AS (
    SELECT CASE WHEN year_a < year_b THEN paper_b ELSE paper_a END AS src,
           CASE WHEN year_a < year_b THEN paper_a ELSE paper_b END AS dst,
           jaccard_distance,
           CASE WHEN year_a < year_b THEN era_b ELSE era_a END AS src_era,
           CASE WHEN year_a < year_b THEN era_a ELSE era_b END AS dst_era
    FROM oriented
    UNION ALL
    SELECT paper_b, paper_a, jaccard_distance, era_b, era_a FROM oriented WHERE year_a = year_b
  ),
  labelled_links AS (
    SELECT src, dst, jaccard_distance, src_era, dst_era, CASE WHEN src_era = dst_era THEN 1 ELSE 0 END AS label
    FROM links
  )"""

DISCOVERED_LINKS = f"""
{_TEXT_CTES},{_SIMILAR_PAIRS},{_EXACT_ERAS},{_LINKS}
SELECT src, dst, jaccard_distance, src_era::INTEGER AS src_era, dst_era::INTEGER AS dst_era, label::INTEGER AS label
FROM labelled_links
"""

DISCOVERY_SCORES = f"""
{_TEXT_CTES},{_SIMILAR_PAIRS},{_EXACT_ERAS},{_LINKS},{_EDGE_LINES},
  predicted AS (SELECT src, dst FROM labelled_links WHERE label = 1),
  counts AS (
    SELECT (SELECT count(*) FROM predicted) AS predicted,
           (SELECT count(*) FROM edges) AS true_edges,
           (SELECT count(*) FROM predicted p JOIN edges e USING (src, dst)) AS matched
  )
SELECT predicted::BIGINT AS predicted, true_edges::BIGINT AS true_edges, matched::BIGINT AS matched,
  CASE WHEN predicted = 0 THEN 0.0 ELSE matched / predicted END AS precision,
  CASE WHEN true_edges = 0 THEN 0.0 ELSE matched / true_edges END AS recall,
  CASE WHEN predicted = 0 OR true_edges = 0 OR matched = 0 THEN 0.0
       ELSE 2 * (matched / predicted) * (matched / true_edges) / ((matched / predicted) + (matched / true_edges)) END AS f1
FROM counts
"""

DISCOVERY_SCORES_COUNTING_REPEATS = f"""
{_TEXT_CTES},{_SIMILAR_PAIRS},{_EXACT_ERAS},{_EDGE_LINES},
  both_orders AS (
    SELECT s.paper_a AS a, s.paper_b AS b FROM similar_pairs s
    UNION ALL
    SELECT s.paper_b, s.paper_a FROM similar_pairs s
  ),
  link_rows AS (
    SELECT CASE WHEN ea.year < eb.year THEN o.b ELSE o.a END AS src,
           CASE WHEN ea.year < eb.year THEN o.a ELSE o.b END AS dst,
           CASE WHEN ea.era = eb.era THEN 1 ELSE 0 END AS label
    FROM both_orders o JOIN paper_era ea ON ea.paper_id = o.a JOIN paper_era eb ON eb.paper_id = o.b
  ),
  predicted AS (SELECT src, dst FROM link_rows WHERE label = 1),
  counts AS (
    SELECT (SELECT count(*) FROM predicted) AS predicted,
           (SELECT count(*) FROM edge_lines) AS true_edges,
           (SELECT count(*) FROM predicted p JOIN edge_lines e USING (src, dst)) AS matched
  )
SELECT predicted::BIGINT AS predicted, true_edges::BIGINT AS true_edges, matched::BIGINT AS matched,
  CASE WHEN predicted = 0 THEN 0.0 ELSE matched / predicted END AS precision,
  CASE WHEN true_edges = 0 THEN 0.0 ELSE matched / true_edges END AS recall,
  CASE WHEN predicted = 0 OR true_edges = 0 OR matched = 0 THEN 0.0
       ELSE 2 * (matched / predicted) * (matched / true_edges) / ((matched / predicted) + (matched / true_edges)) END AS f1
FROM counts
"""

CONFIRMED_LINKS = f"""
{_TEXT_CTES},{_SIMILAR_PAIRS},{_EXACT_ERAS},{_LINKS},{_EDGE_LINES}
SELECT l.src, l.dst, l.jaccard_distance, e.copies::BIGINT AS copies
FROM labelled_links l JOIN edges e USING (src, dst)
WHERE l.label = 1
"""

UNRECORDED_LINKS = f"""
{_TEXT_CTES},{_SIMILAR_PAIRS},{_EXACT_ERAS},{_LINKS},{_EDGE_LINES}
SELECT l.src, l.dst, l.jaccard_distance, ps.title AS src_title, pd.title AS dst_title
FROM labelled_links l
LEFT JOIN linked k ON k.lo = least(l.src, l.dst) AND k.hi = greatest(l.src, l.dst)
LEFT JOIN papers ps ON ps.paper_id = l.src
LEFT JOIN papers pd ON pd.paper_id = l.dst
WHERE l.label = 1 AND k.lo IS NULL
"""

_PAIR_VECTORS = f"""
  lower_papers AS (SELECT paper_id, lower(authors) AS authors, lower(journal) AS journal FROM papers),
  lower_authors AS (
    SELECT paper_id, journal,
      CASE
        WHEN authors IS NULL THEN NULL
        WHEN regexp_full_match(authors, ',+') THEN []::VARCHAR[]
        ELSE string_split(regexp_replace(authors, ',+$', ''), ',')
      END AS entries
    FROM lower_papers
  ),
  pair_rows AS (
    SELECT 'train' AS pair_set, src, dst, label FROM train_pairs
    UNION ALL
    SELECT 'test', src, dst, NULL::INTEGER FROM test_pairs
  ),
  usable AS MATERIALIZED (
    SELECT r.*, row_number() OVER () AS row_key FROM pair_rows r
    WHERE r.src IN (SELECT paper_id FROM papers) AND r.dst IN (SELECT paper_id FROM papers)
  ),
  dots AS (
    SELECT u.row_key, w1.variant, sum(w1.weight * w2.weight) AS dot
    FROM usable u
    JOIN weights w1 ON w1.paper_id = u.src AND w1.variant IN ('title', 'abstract')
    JOIN weights w2 ON w2.paper_id = u.dst AND w2.variant = w1.variant AND w2.bucket = w1.bucket
    GROUP BY ALL
  )"""

PAIR_FEATURES = f"""
{_TEXT_CTES},{_PAIR_VECTORS}
SELECT u.pair_set, u.src || ' ' || u.dst AS pair_id, u.src, u.dst, u.label,
  coalesce(da.dot, 0.0) AS abstract_dot, coalesce(dt.dot, 0.0) AS title_dot,
  CASE WHEN a.entries IS NOT NULL AND b.entries IS NOT NULL AND len(list_intersect(a.entries, b.entries)) > 0
       THEN 1 ELSE 0 END AS shares_author,
  CASE WHEN a.journal = b.journal THEN 1 ELSE 0 END AS same_journal
FROM usable u
JOIN lower_authors a ON a.paper_id = u.src
JOIN lower_authors b ON b.paper_id = u.dst
LEFT JOIN dots da ON da.row_key = u.row_key AND da.variant = 'abstract'
LEFT JOIN dots dt ON dt.row_key = u.row_key AND dt.variant = 'title'
"""

DEDUPLICATED_REQUESTS = """
WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY request_id) AS deliveries,
      row_number() OVER (PARTITION BY request_id
                         ORDER BY received_at, src NULLS FIRST, dst NULLS FIRST, client NULLS FIRST,
                                  sent_at NULLS FIRST) AS rn
    FROM link_requests
  )
SELECT request_id, src, dst, client, sent_at, received_at AS first_received_at, deliveries::BIGINT AS deliveries,
  (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS lateness_seconds,
  CASE
    WHEN dst IS NULL THEN 'broken'
    WHEN src NOT IN (SELECT paper_id FROM papers) OR dst NOT IN (SELECT paper_id FROM papers) THEN 'unknown_paper'
    ELSE 'ok'
  END AS status
FROM ranked WHERE rn = 1
"""

# Citations between different papers, as the network jobs see them.
_NETWORK_EDGES = f"""
edges AS (SELECT DISTINCT src, dst FROM ({CITATION_EDGES}) WHERE src <> dst)
"""

COCITED_PAPERS = f"""
WITH {_NETWORK_EDGES},
received AS (SELECT dst, count(*) AS cited_by FROM edges GROUP BY dst),
together AS (
  SELECT a.dst AS paper_id, b.dst AS related_id, count(*) AS together
  FROM edges a JOIN edges b ON a.src = b.src AND a.dst <> b.dst
  WHERE a.dst IN (SELECT paper_id FROM papers) AND b.dst IN (SELECT paper_id FROM papers)
  GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY paper_id ORDER BY together DESC, cited_by, related_id) AS position
  FROM together JOIN received ON related_id = dst)
SELECT paper_id, CAST(position AS INT) AS position, related_id, together FROM ranked WHERE position <= 10
"""

PAIR_NETWORK_SCORES = """
WITH links AS (
  SELECT src AS p, dst AS q FROM train_pairs WHERE label = 1 AND src <> dst
  UNION SELECT dst, src FROM train_pairs WHERE label = 1 AND src <> dst),
degree AS (SELECT p, count(*) AS n FROM links GROUP BY p),
pairs AS (SELECT DISTINCT src, dst FROM test_pairs),
common AS (
  SELECT src, dst, count(*) AS n, sum(1 / ln(d.n)) AS score
  FROM pairs JOIN links a ON a.p = src JOIN links b ON b.p = dst AND b.q = a.q JOIN degree d ON d.p = a.q
  WHERE src <> dst GROUP BY src, dst)
SELECT pairs.src, pairs.dst, coalesce(s.n, 0) AS src_links, coalesce(d.n, 0) AS dst_links,
       coalesce(common.n, 0) AS common_links, coalesce(score, 0.0) AS adamic_adar
FROM pairs LEFT JOIN degree s ON s.p = pairs.src LEFT JOIN degree d ON d.p = pairs.dst
LEFT JOIN common ON common.src = pairs.src AND common.dst = pairs.dst
"""

AUTHOR_IMPACT = f"""
WITH {_NETWORK_EDGES},
received AS (SELECT dst, count(*) AS n FROM edges GROUP BY dst),
named AS (
  SELECT DISTINCT paper_id, regexp_replace(unnest(string_split(lower(authors), ',')), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS author
  FROM papers),
placed AS (
  SELECT author, coalesce(n, 0) AS n, row_number() OVER (PARTITION BY author ORDER BY coalesce(n, 0) DESC) AS place
  FROM named LEFT JOIN received ON dst = paper_id WHERE author <> ''),
impact AS (
  SELECT author, count(*) AS papers, sum(n)::BIGINT AS citations, count(*) FILTER (n >= place) AS h_index FROM placed GROUP BY author)
SELECT *, rank() OVER (ORDER BY h_index DESC) AS rank FROM impact
"""

CLIENT_DELIVERIES = f"""
WITH requests AS ({DEDUPLICATED_REQUESTS})
SELECT client, CAST(epoch_ms(epoch_ms(sent_at)) AS DATE) AS day, count(*) AS requests, sum(deliveries)::BIGINT AS deliveries,
       count(*) FILTER (status = 'broken') AS broken, count(*) FILTER (status = 'unknown_paper') AS unknown_paper,
       quantile_disc(lateness_seconds, 0.95) AS p95_lateness_seconds
FROM requests GROUP BY ALL
"""
