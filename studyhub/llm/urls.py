"""Allow or block pages by url rules that are looked up by one literal token each.

Every rule is a regular expression with the literal tokens that any matching
url must hold: whole words, or runs of four characters of a host for words that
hosts join to others. Rules are indexed by the token that the fewest urls have,
urls fetch candidate rules with their own tokens, and only those expressions
run. So the work follows the matches, not the number of rules times urls.

Host rules such as `example.com/de/` fit a host, all its subdomains and every
path that starts with theirs; the longest one that fits decides. Where none
does, pattern rules decide, and a url without any match is allowed.
"""

import re

from pyspark.sql import functions as F

from studyhub.llm.common import read_corpus_table, stored

# (action, host and path)
HOST_RULES = [
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
]
# What a host is for shows even inside a compound such as `bestbetting365`; the expressions leave out longer, harmless words.
HOST_PARTS = {
    "betting": "(?<!a)betting", "blackjack": "blackjack", "bookmaker": "bookmaker", "casino": "casino", "freebet": "freebet", "gambling": "gambling",
    "jackpot": "jackpot", "kasino": "kasino", "poker": "poker", "roulette": "roulette", "sportsbook": "sportsbook", "sportwetten": "sportwetten",
    "bet365": "bet365", "1xbet": "1xbet", "camgirl": "camgirl", "escortgirl": "escortgirl", "escortservice": "escortservice", "hentai": "hentai",
    "livesex": "livesex", "porn": "porn(?!ic)", "sexcam": "sexcam", "xvideos": "xvideos", "cialis": "(?<!spe)(?<!so|ra)cialis", "kamagra": "kamagra",
    "levitra": "levitra", "viagra": "viagra", "piratebay": "piratebay", "warez": "warez", "linkfarm": "linkfarm",
}
# Words that tell what a site is for only where they stand alone in its host.
HOST_WORDS = """
    bet bets wager wagers gamble gambler gamblers wetten slot slots lotto lottery lotteries bingo baccarat bookie bookies apuestas freespins
    sex sexy nude nudes naked erotic erotica erotik xxx xxxx milf milfs escort escorts hooker hookers callgirl callgirls hookup hookups nsfw
    pill pills meds steroids xanax valium tramadol oxycodone potenzmittel
    crack cracks cracked keygen keygens serialz nulled pirated torrent torrents appz
    payday backlinks spam spams spammer spammers getrichquick
""".split()
# Two words of a host that are harmless one by one.
HOST_PAIRS = [(a, b) for a in ("ad", "ads", "adserver") for b in ("track", "tracker", "click", "clicks", "banner", "banners", "serve", "server")]
HOST_PAIRS += [("adult", b) for b in ("x", "chat", "cams", "dating", "tube", "video", "videos")]
# Sites that help people to stop.
HELP_PAIRS = [("gambling", b) for b in ("help", "helpline", "addiction", "anonymous", "recovery", "support")]
# Sections that explain words instead of selling what they name.
REFERENCE_SECTIONS = ["wiki", "dictionary", "encyclopedia", "glossary", "definition", "thesaurus"]
# Unwanted wherever they stand alone in a path.
PATH_WORDS = """
    porn porno pornos porns pornstar pornstars xxx xxxx hentai milf milfs camgirl camgirls sexcam sexcams livesex sexchat nsfw hardcoresex
    blowjob blowjobs callgirl callgirls escorts warez keygens serialz piratebay appz
""".split()
# Unwanted as the name of a whole folder or page.
PATH_SECTIONS = """
    casino casinos kasino gambling betting poker roulette blackjack baccarat jackpot jackpots sportsbook sportsbooks bookmakers freebets
    freespins sportwetten apuestas keygen
""".split()
# Goods that a path may name, and the words that offer them.
_MEDICINES = "pills viagra cialis levitra kamagra sildenafil tadalafil xanax valium tramadol oxycodone phentermine".split()
_GAMES = "casino casinos gambling betting poker roulette blackjack jackpot".split()
OFFERS = [(g, o) for g in _MEDICINES for o in ("buy", "cheap", "order", "online", "discount", "overnight")]
OFFERS += [(g, o) for g in _GAMES for o in ("online", "free", "bonus", "bonuses", "best", "win", "deposit")]
OFFERS += [("escort", o) for o in ("girl", "girls", "service", "services", "agency")]
MAX_BROADCAST_RULES = 100_000
_GRAM = 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_RULES = "rule string, action string, specificity int, expression string, tokens array<string>"


def host_rule(action, rule):
    """Rule row for `host/path`; the path may be any prefix."""
    host, slash, path = rule.partition("/")
    # The last token counts only if the rule says where it ends.
    whole = re.sub(r"[A-Za-z0-9]+$", "", rule)
    tokens = re.findall(r"[A-Za-z0-9]+", whole)
    return rule, action, len(rule), rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", tokens


def part_rule(action, part, expression):
    """Rule row for `part` anywhere in a host; it is looked up by one of its runs of four characters."""
    return None, action, 0, rf"^[^/]*{expression}", [f"~{part[i : i + _GRAM]}" for i in range(len(part) - _GRAM + 1)]


def word_rule(action, *words, within="host", specificity=0):
    """Rule row for lower-case words that all stand alone in one part of the url, in any case.

    `within` is `host`, `path`, or `section` for a whole folder or page name of
    the path.
    """
    start, before, after = {
        "host": ("^", r"(?:[^/]*[^A-Za-z0-9/])?", r"(?:[^A-Za-z0-9]|$)"),
        "path": ("^[^/]*/", r"(?:.*[^A-Za-z0-9])?", r"(?:[^A-Za-z0-9]|$)"),
        "section": ("^[^/]*/", r"(?:.*/)?", r"(?:[/.]|$)"),
    }[within]
    return None, action, specificity, f"(?i){start}" + "".join(f"(?={before}{w}{after})" for w in words), list(words)


def url_parts(url):
    """Host (A-Z as a-z) and path of a url column; both empty without `://` or for null."""
    rest = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url)))
    host = F.coalesce(F.regexp_extract(rest, r"^([^/?#]*)", 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))
    return F.translate(host, _UPPER, _LOWER), path


def judge_urls(pages, rules, id_col="page_id", url_col="url"):
    """Verdict on every row of `pages`: `page_id`, `host`, `path`, `rule`, `verdict`.

    `rules` are rows made by `host_rule`, `part_rule` and `word_rule`. `rule` is
    the host rule that decided, else null. The most specific rule decides;
    between equal ones the smaller text of a host rule, then `allow`. Null urls
    have an empty host and path and are allowed; repeated rows stay; other
    columns are ignored. Rules without a token can't be looked up and are
    refused.
    """
    if any(not tokens for *_, tokens in rules):
        raise ValueError("every rule needs a token that it names whole")
    spark = pages.sparkSession
    host, path = url_parts(F.col(f"`{url_col}`"))
    asked = pages.select(F.col(f"`{id_col}`").alias("page_id"), host.alias("host"), path.alias("path"))
    sites = stored(asked.select("host", "path").distinct(), "sites")
    # Host rules keep the case of the path, words don't.
    spellings = F.concat("host", "path", F.lit(" "), F.translate("path", _UPPER, _LOWER))
    starts = F.when(F.length("host") >= _GRAM, F.sequence(F.lit(1), F.length("host") - (_GRAM - 1))).otherwise(F.array().cast("array<int>"))
    parts = F.transform(starts, lambda at: F.concat(F.lit("~"), F.col("host").substr(at, F.lit(_GRAM))))
    token = F.explode(F.array_distinct(F.concat(F.split(spellings, "[^A-Za-z0-9]+"), parts)))
    tokens = sites.select("host", "path", token.alias("token"))
    # The rules are a list of known length; a short one goes to every task, so frequent tokens need no shuffle.
    whole = F.broadcast if len(rules) <= MAX_BROADCAST_RULES else lambda df: df

    listed = spark.createDataFrame(rules, _RULES)
    words = listed.select("rule", "expression", F.explode("tokens").alias("token"))
    uses = tokens.join(whole(words.select("token").distinct()), "token").groupBy("token").count()
    rarest = (
        words.join(uses, "token", "left")
        .groupBy("expression")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("uses"), "token")).alias("best"))
        .select("expression", F.col("best.token").alias("token"))
    )
    index = listed.drop("tokens").join(rarest, "expression")
    fits = tokens.join(whole(index), "token").where(F.expr("concat(host, path) rlike expression"))
    order = F.struct((-F.col("specificity")).alias("place"), "rule", "action")
    decided = fits.groupBy("host", "path").agg(F.min(order).alias("best"))
    return asked.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.action", F.lit("allow")).alias("verdict")
    )


def standing_rules():
    """All rule rows: host rules first, then what a host is for, offers in a path, reference sections, and single words of a path."""
    rules = [host_rule(*r) for r in HOST_RULES]
    rules += [part_rule("block", *part) for part in HOST_PARTS.items()]
    rules += [word_rule("block", w) for w in HOST_WORDS] + [word_rule("block", *pair) for pair in HOST_PAIRS]
    rules += [word_rule("allow", *pair) for pair in HELP_PAIRS]
    rules += [word_rule("block", *pair, within="path", specificity=-1) for pair in OFFERS]
    rules += [word_rule("allow", w, within="section", specificity=-2) for w in REFERENCE_SECTIONS]
    rules += [word_rule("block", w, within="path", specificity=-3) for w in PATH_WORDS]
    return rules + [word_rule("block", w, within="section", specificity=-3) for w in PATH_SECTIONS]


def page_verdicts(spark, tables_dir):
    """Verdict on the url of every page by the standing rules."""
    return judge_urls(read_corpus_table(spark, tables_dir, "pages"), standing_rules())
