"""Reading the trip feed and the zone lookup; writing tables and report files."""
