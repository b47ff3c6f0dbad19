"""Jobs that compose operators into stored-table refreshes."""
