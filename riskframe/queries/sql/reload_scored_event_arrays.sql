${publish_scored_events}
