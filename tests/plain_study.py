"""The cohort study in plain Python over lists of raw rows, to compare the jobs with."""

import math
import re
from collections import Counter, defaultdict

TAGS = {"First Semester": "S1", "Winter School": "S1", "Second Semester": "S2", "Summer School Reg Students": "S2", "Year": "Y"}
TAGS |= {"Examination after 1 semester": "SE", "Quarter One": "Q1", "Quarter Two": "Q2", "Quarter Three": "Q3", "Quarter Four": "Q4"}
DROPPED = {950, 967, 976, 977, 981, 984, 985, 989, 995, 996, 997}


def span(line, start, end):
    return line[start:end].strip(" ") or None


def year(name):
    return int(name.split("/")[1][:4])


def number(text):
    text = (text or "").strip(" ")
    return float(text) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", text) else None


def band(mark):
    for low, high, name in [(-1, 0, "0"), (0, 29, "0-29"), (29, 49, "30-49"), (49, 59, "50-59"), (59, 74, "60-74"), (74, 101, "75+")]:
        if low < mark <= high:
            return name
    return None


class PlainStudy:
    """Raw tables with what every study shares; ``removed`` counts what each rule takes away."""

    def __init__(self, plan_lines, enrolment_lines, mark_rows):
        self.removed = Counter()
        self.plans, self.names = [], {}
        for (name, code), line in sorted(self._first_lines(plan_lines).items()):
            digit, plan = span(line, 98, 99), span(line, 106, 171)
            self.plans.append((code, int(digit) if digit and digit.isdigit() else None, plan))
            self.names[code] = plan
        self.panel = self._panel(enrolment_lines)
        self.marks = {(r.file_name, r.line_no): r for r in mark_rows if r.student_id is not None}

    @staticmethod
    def _first_lines(lines):
        first = {}
        for r in sorted(lines, key=lambda r: r.line_no):
            code = span(r.line, 0, 15)
            if code:
                first.setdefault((r.file_name, code), r.line)
        return first

    def _panel(self, lines):
        best = {}
        for r in lines:
            student = (span(r.line, 0, 15) or "").strip()
            if student.isdigit():
                started = span(r.line, 45, 53)
                row = ((started is None, started or ""), r.file_name, r.line_no, span(r.line, 30, 45), span(r.line, 88, 89))
                key = int(student), year(r.file_name)
                self.removed["second registrations"] += key in best
                best[key] = min(best.get(key, row), row, key=lambda row: row[:3])
        panel = defaultdict(dict)
        for (student, term), ((missing, started), _, _, code, status) in best.items():
            self.removed["no commencement"] += missing
            if not missing:
                begins = None
                if re.fullmatch("[0-9]{6}", started[:6]):
                    begins = 1 + term - int(started[:4]) - (int(started[4:6]) >= 5)
                panel[student][term] = code, status, begins
        return panel

    def codes(self, prefix="BEng", exclude="Engage"):
        found = set()
        for code, years, plan in self.plans:
            if years is None or years <= 2 or plan is None or not plan.startswith(prefix):
                self.removed["other or short programmes"] += 1
            elif exclude and exclude in plan:
                self.removed["excluded programmes"] += 1
            else:
                found.add(code)
        return found

    def history(self, cohort, codes):
        """{student: {term: (plan, status)}} of an intake."""
        members = {}
        for student, terms in self.panel.items():
            code, _, begins = terms.get(cohort, (None, None, None))
            if code not in codes:
                continue
            if begins != 1:
                self.removed["not first year"] += 1
            elif any(terms.get(t, (0, 0))[1] == "F" for t in (cohort, cohort + 1)):
                self.removed["early graduates"] += 1
            else:
                members[student] = {t: (self.names.get(c), s) for t, (c, s, _) in terms.items() if t >= cohort}
        return members

    def clean(self, members):
        """Cleaned attempts (student, term, course, repeat, label, mark), and the advanced entrants."""
        rows = [r for r in self.marks.values() if r.student_id in members]
        if not rows:
            return [], set()
        first = min(r.term for r in rows)
        advanced = {r.student_id for r in rows if r.term == first and r.course_code[4:5] != "1"}
        self.removed["advanced entrants"] += len(advanced)
        found, seen = [], set()
        for r in sorted(rows, key=lambda r: (r.term, r.file_name, r.line_no)):
            mark, level = number(r.final_mark), r.course_code[4:5]
            if r.student_id in advanced or mark is None:
                continue
            if mark in (987, 988, 992):
                self.removed["recoded"] += 1
                half = number(r.semester_mark)
                mark = None if half is None else min(half, 0.0)
            if mark in DROPPED:
                self.removed["status codes"] += 1
                continue
            if not (level.isdigit() and int(level) < 5):
                self.removed["postgraduate modules"] += 1
                continue
            repeat = (r.student_id, r.course_code) in seen
            seen.add((r.student_id, r.course_code))
            if r.session_desc not in TAGS:
                self.removed["unknown sessions"] += 1
                continue
            label = f"{r.course_code}{' (R)' if repeat else ''} ({TAGS[r.session_desc]})"
            found.append((r.student_id, r.term, r.course_code, repeat, label, mark))
        return found, advanced

    @staticmethod
    def outcomes(members, clean, prefix="BEng", min_years=4):
        """{student: (outcome, graduated)}"""
        marked = {s: members[s] for s in {row[0] for row in clean}}
        terms = [t for history in marked.values() for t in history]
        found = {}
        for student, history in marked.items():
            own = {t: (p, s) for t, (p, s) in history.items() if p and p[0] in "BL" and "Hons" not in p}
            if not own:
                continue
            done, last = [t for t in sorted(own) if own[t][1] == "F"], max(own)
            if done:
                stayed = own[done[0]][0].startswith(prefix)
                outcome = f"Graduated_{done[0] - min(terms) - min_years + 1}" if stayed else "Graduated (T)"
            elif last == max(terms):
                outcome = f"Active ({prefix if own[last][0].startswith(prefix) else 'Other'})"
            else:
                outcome = "Discontinued"
            found[student] = outcome, bool(done)
        return found


def best_marks(clean):
    best = {}
    for student, _, _, _, label, mark in clean:
        if mark is not None:
            best[student, label] = max(mark, best.get((student, label), mark))
    return best


def early_warnings(study, cohorts, min_students=10):
    """{(cohort, student): (chance, modules)}, every factor of the product taken by itself."""
    states, outcomes = {}, {}
    for cohort in cohorts:
        members = study.history(cohort, study.codes())
        clean, _ = study.clean(members)
        rows = [row for row in clean if row[1] == cohort]
        states[cohort] = {row[0]: {} for row in rows}
        for (student, label), mark in best_marks(rows).items():
            if band(mark):
                states[cohort][student][label] = band(mark)
        outcomes[cohort] = study.outcomes(members, clean)
    training = {s: x for s, x in states[cohorts[0]].items() if s in outcomes[cohorts[0]]}
    graduated = {s: outcomes[cohorts[0]][s][1] for s in training}
    support = Counter(label for x in training.values() for label in x)
    kept = [label for label, n in support.items() if n >= min_students]
    found = {}
    sizes = Counter(graduated.values())
    counts = {f: Counter((x.get(f, "*"), graduated[s]) for s, x in training.items()) for f in kept}
    for cohort in cohorts[1:]:
        for student, x in states[cohort].items() if training else ():
            score = {}
            for of_class, size in sizes.items():
                score[of_class] = math.log(size / len(training))
                for f in kept:
                    occurring = len({state for state, _ in counts[f]})
                    score[of_class] += math.log((counts[f][x.get(f, "*"), of_class] + 1) / (size + occurring))
            top = max(score.values())
            total = sum(math.exp(v - top) for v in score.values())
            chance = math.exp(score[True] - top) / total if True in score else 0.0
            found[cohort, student] = chance, sum(f in x for f in kept)
    return found
