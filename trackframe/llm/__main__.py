from trackframe.llm.cli import main

raise SystemExit(main())
