"""URL filter: fixed host and path rules, and a learnt verdict for every other URL.

The learnt part is a logistic regression on hashed character n-grams of host and
path. It is trained on a small table of labelled URLs; everything runs in Spark's own
functions and estimators.

A URL that is null or has no ``://`` has an empty host and path; like any other URL
without a rule it gets the model's verdict. Extra columns pass through, except those
named like a result column, which are replaced.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LENGTHS = (3, 4, 5)
BUCKETS = 1 << 16

# (host, path, verdict): a rule holds for the host and all its subdomains.
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]

# Labelled URLs: advertising, tracking, gambling, adult and malware addresses are blocked.
BLOCKED = """
ads.example/banner/1 ads-server.example/click ad-track.example/pixel.gif adtrack.example/en/20 tracker.example/t?id=1
tracking.example/collect track-ads.example/de/3 adserver.example/serve click-track.example/out popads.example/pop
banner-ads.example/fr/11 m.adclick.example/go www.ad-network.example/imp doubleads.example/x retargeting-ads.example/r
analytics-track.example/beacon casino.example/slots online-casino.example/bonus bet-casino.example/en/7
poker-win.example/play sexcam.example/live porn-tube.example/video xxx-videos.example/watch adult-dating.example/join
free-bets.example/en/5 sports-bets.example/odds casino-games.example/en/9 adult.example/x free-viagra.example/buy cheap-pills.example/order crack-keygen.example/download warez-torrent.example/get
malware-update.example/setup.exe phishing-login.example/verify spam-offers.example/win lottery-prize.example/claim
blog.ads-partner.example/es/5 m.track-user.example/en/12 www.adware.example/install
"""
ALLOWED = """
news.example/world/article-12 blog.example/en/204.html www.university.example/research/paper encyclopedia.example/wiki/river
docs.example/guide/install library.example/books/19 weather.example/today m.recipes.example/fr/soup history.example/de/90
museum.example/exhibits school.example/en/lessons/4 health.example/advice/sleep www.garden.example/plants science.example/es/314
forum.example/thread/77 travel.example/en/lisbon music.example/lyrics/8 www.theatre.example/programme city.example/council
sports.example/results/2020 m.thorin.example/en/4821 blog.shering.example/en/9034.html www.tionst.example/de/1183
thander.example/fr/5520 anersh.example/es/6712 www.ontheth.example/en/31877 heating.example/page?x=2 nature.example/birds
m.rereth.example/en/22045 charity.example/about blog.inthese.example/en/15260 maps.example/route farm.example/en/harvest
trade.example/reports/3 radio.example/live traffic.example/roads admin-guide.example/en/1 address.example/book
"""


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path; digits count as one another."""
    def of(text: Column, n: int) -> Column:
        last = F.greatest(F.length(text) - (n - 1), F.lit(1))
        return F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(text, i, F.lit(n)))

    h = F.concat(F.lit("^"), host, F.lit("$"))
    p = F.regexp_replace(F.concat(F.lit("/"), path), "[0-9]+", "0")
    return F.concat(*[of(text, n) for text in (h, p) for n in LENGTHS])


def examples(spark: SparkSession) -> DataFrame:
    """The labelled URLs as a table: ``url`` and ``label`` (1: block)."""
    rows = [(f"http://{u}", float(label)) for label, urls in ((1, BLOCKED), (0, ALLOWED)) for u in urls.split()]
    rows.append(("http://", 0.0))  # nothing speaks against an address that names nothing
    return spark.createDataFrame(rows, "url string, label double")


def fit(labelled: DataFrame) -> PipelineModel:
    """Fit the classifier on a table of ``url`` and ``label``."""
    host, path = split_url(F.col("url"))
    hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=BUCKETS, binary=True)
    regression = LogisticRegression(regParam=0.01, maxIter=50)
    return Pipeline(stages=[hashed, regression]).fit(labelled.select("label", _grams(host, path).alias("grams")))


def judge(urls: DataFrame, model: PipelineModel, rules: list[tuple[str, str, str]] = RULES,
          url: str = "url") -> DataFrame:
    """Add host, path, the longest rule that fits, and the verdict, to every URL."""
    host, path = split_url(F.col(url))
    rows = urls.drop("host", "path", "rule", "verdict").select("*", host.alias("host"), path.alias("path"))
    rule = given = F.lit(None).cast("string")
    for h, p, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == h) | F.col("host").endswith(f".{h}")) & F.col("path").startswith(p)
        rule, given = F.when(fits, h + p).otherwise(rule), F.when(fits, verdict).otherwise(given)
    own = rows.columns
    guess = F.when(F.col("__p") == 1, "block").otherwise("allow")
    held = rows.select(F.struct(*own).alias("__row"), _grams(F.col("host"), F.col("path")).alias("grams"))
    return (model.transform(held).select("__row.*", F.col("prediction").alias("__p"))
            .select(*own, rule.alias("rule"), F.coalesce(given, guess).alias("verdict")))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge the address of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge(pages, fit(examples(spark))).drop("url")
