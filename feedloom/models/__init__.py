"""Models trained on feeds and account snapshots."""
