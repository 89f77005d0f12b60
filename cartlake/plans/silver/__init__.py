"""Silver layer: cleaning rules, the jobs that apply them, and rejected-row handling."""
