"""End-to-end refresh jobs that read a state, apply one or more runs and write new tables."""
