-- Stays kept current from the stream equal those of the whole log.
{location_stays}
