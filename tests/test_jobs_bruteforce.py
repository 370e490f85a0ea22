"""Jobs without reference SQL, checked against brute-force versions of their rules on real tables."""

from __future__ import annotations

import datetime as dt
import os
import re

from dockcast.operators.stats import exact_quantiles
from dockcast.plans import baseline
from dockcast.plans.archive import Archive


def test_approx_cuts_stay_within_one_percent_of_rank(spark, mid_dir):
    approx = {r["target"]: r for r in baseline.approx_risk_thresholds(spark, mid_dir).collect()}
    exact = {r["target"]: r for r in baseline.baseline_risk_thresholds(spark, mid_dir).collect()}
    probs = baseline._train_probabilities(Archive(spark, mid_dir))
    band = {r["target"]: r for r in exact_quantiles(
        probs, ["target"], "p", {"lo70": 0.69, "hi70": 0.71, "lo90": 0.89, "hi90": 0.91}).collect()}
    for target, r in approx.items():
        assert r["rows"] == exact[target]["rows"]
        b = band[target]
        assert b["lo70"] <= r["uncertain_threshold"] <= b["hi70"]
        assert b["lo90"] <= r["high_risk_threshold"] <= b["hi90"]


def _brute_resolve(requests, catalogue):
    out = {}
    for q in requests:
        rid, station, name, date, hour = q["request_id"], q["station"], q["name"], q["date"], q["hour"]
        if station is None and name is None:
            out[rid] = ("invalid_request", None, None)
            continue
        try:
            ok_date = re.fullmatch(r"\d{4}-\d{2}-\d{2}", date) is not None and dt.date.fromisoformat(date)
        except ValueError:
            ok_date = False
        if not ok_date:
            out[rid] = ("invalid_date", None, None)
            continue
        if station is not None:
            hit = [c for c in catalogue if c["station"] == station]
            status, one, cands = ("ok", station, None) if hit else ("unknown", None, None)
        else:
            try:
                pattern = re.compile(name, re.IGNORECASE)
            except re.error:
                out[rid] = ("invalid_pattern", None, None)
                continue
            hits = sorted(c["station"] for c in catalogue
                          if c["station_name"] is not None and pattern.search(c["station_name"]))
            if not hits:
                status, one, cands = "unknown", None, None
            elif len(hits) == 1:
                status, one, cands = "ok", hits[0], None
            else:
                status, one, cands = "ambiguous", None, hits
        if status == "ok" and hour is not None and not 0 <= hour <= 23:
            status = "invalid_hour"
        out[rid] = (status, one, cands)
    return out


def test_resolve_matches_brute_force(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        a = Archive(spark, data_dir)
        catalogue = a.catalogue.collect()
        requests = a.requests.collect()
        want = _brute_resolve(requests, catalogue)
        got = {r["request_id"]: (r["status"], r["station"], r["candidates"])
               for r in baseline.resolve_forecast_requests(spark, data_dir).collect()}
        assert got == want
