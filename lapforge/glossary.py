"""Descriptions of columns whose names aren't self-explanatory. The catalog shows them in ``DESCRIBE`` output."""

COLUMN_DESCRIPTIONS = {
    "year": "The season.",
    "round_number": "The race within the season. Round order need not be date order.",
    "driver": "The driver's code, compared exactly.",
    "driver_number": "The number on the car; not unique.",
    "session_type": "R for a race; the feed also has Q, S and FP1.",
    "loaded_at": "When the row was loaded. In a mart, the latest load among its laps.",
    "session_time_sec": "The session clock at the lap's end; may be NaN.",
    "lap_start_time_sec": "The session clock at the lap's start.",
    "pit_in_time_sec": "The session clock on entering the pit lane.",
    "pit_out_time_sec": "The session clock on leaving the pit lane.",
    "position": "The place at the lap's end.",
    "stint": "The driver's set of tyres, counted from 1.",
    "tyre_compound": "Should be SOFT, MEDIUM, HARD, INTERMEDIATE or WET; null if unknown.",
    "tyre_life_laps": "The age of the set, including laps from before it was fitted in this race.",
    "is_fresh_tyre": "The set was new when it was fitted.",
    "speed_trap_i1": "Speed in km/h at the first intermediate point.",
    "speed_trap_i2": "Speed in km/h at the second intermediate point.",
    "speed_trap_fl": "Speed in km/h on the finish line.",
    "speed_trap_st": "Speed in km/h on the longest straight.",
    "track_status": "The lap's codes: 1 clear, 2 yellow, 3 and 4 safety car, 5 red, 6 and 7 virtual safety car.",
    "is_deleted": "The officials struck out the lap's time.",
    "is_inferred": "The timing service filled the lap in and didn't measure it.",
    "is_accurate": "The timing of the lap is trusted.",
    "is_green_flag_lap": "The track status holds no code from 2 to 7; null if it is unknown.",
    "is_pit_lap": "The lap ended in the pit lane.",
    "is_outlap": "The lap began in the pit lane.",
    "stint_lap_number": "Counts all rows of the stint from 1, repeats and pit laps too.",
    "gap_to_fastest_lap_sec": "Against the fastest lap of any kind that the race had when this row was written.",
    "total_green_flag_laps": "Clean laps: timed, accurate, under green flag and outside the pit lane.",
    "fastest_lap_sec": "The best of the laps that this table counts.",
    "lap_time_stddev": "Sample standard deviation of the lap times; lower is more consistent.",
    "stint_lap_count": "Timed laps of the stint outside the pit lane, across compounds.",
    "avg_first_3_laps_sec": "Mean time of the counted laps with a stint_lap_number up to 3.",
    "avg_last_3_laps_sec": "Mean time of the counted laps with a stint_lap_number above stint_lap_count - 3.",
    "deg_first_to_last_sec": "Last laps minus first laps; positive if the tyres got slower.",
    "start_position": "The position at the end of the first recorded lap, not on the grid.",
    "finish_position": "The position at the end of the last recorded lap, also after a retirement.",
    "positions_gained": "Start position minus finish position.",
    "pit_stop_count": "Laps that ended in the pit lane, including one to retire there.",
    "total_stints": "The highest stint number.",
    "run_number": "The write that added the row, counted from 1.",
    "run_input": "What that write consumed: a run of another table, or a batch of a stream.",
}
