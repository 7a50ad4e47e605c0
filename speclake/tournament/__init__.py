"""Tournament jobs: team and schedule generation, result validation, and team rankings."""
